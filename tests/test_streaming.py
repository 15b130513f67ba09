"""Streaming counts, seeded and expiring state, restarts and offsets.

Each stream is replayed from files the test writes, one file per batch with
increasing modification times; every job runs once with one batch per
trigger and once with all batches in one trigger, and must agree.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loomkit.plans import messages
from loomkit.streaming import offsets, sources

STREAM = {0: ["fig", "pear,fig,fig"], 1: ["!,fig", "plum"]}


def replay(folder: str, batches: dict[int, list[str]]) -> str:
    os.makedirs(folder, exist_ok=True)
    line_id = 0
    for b, lines in sorted(batches.items()):
        ids = list(range(line_id + 1, line_id + 1 + len(lines)))
        line_id += len(lines)
        table = pa.table({
            "line_id": pa.array(ids, pa.int64()),
            "arrived_at": pa.array([dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)] * len(lines), pa.timestamp("us", tz="UTC")),
            "value": pa.array(lines, pa.string()),
            "batch_id": pa.array([b] * len(lines), pa.int32()),
        })
        path = os.path.join(folder, f"part-{b:05d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + b, 1_700_000_000 + b))
    return folder


def lines_stream(spark, folder, per_trigger):
    return sources.stream_files(spark, folder, sources.WORD_LINE_SCHEMA, "parquet", per_trigger)


def expected_totals(batches: dict[int, list], seeds: dict[str, int], idle: int | None) -> list[tuple]:
    """Seeded totals by a plain loop; keys expire ``idle`` batches after their last token."""
    state, out, line_id = {word: (total, 0) for word, total in seeds.items()}, [], 0
    for b, lines in sorted(batches.items()):
        due = [key for key, (_, last) in state.items() if idle and last + idle <= b]
        for key in due:
            total, last = state.pop(key)
            out.append((last + idle, None, None, key, total, True))
        for line in lines:
            line_id += 1
            for pos, token in enumerate((line or "").split(",") if line else []):
                total = state.get(token, (0, b))[0] + 1
                state[token] = (total, b)
                out.append((b, line_id, pos, token, total, False))
    return sorted(out, key=repr), {key: total for key, (total, _) in state.items()}


MESSAGE_SCHEMA = "topic string, partition_id int, msg_offset bigint, msg_key string, value string, msg_ts timestamp"


def _log(spark):
    ts = dt.datetime(2026, 3, 2)
    rows = [("t", 0, o, None, f"w{o % 3}", ts) for o in range(10, 50)]
    rows += [("t", 1, o, "k", "w", ts) for o in range(10, 50)] + [("u", 0, o, None, "z", ts) for o in range(5, 8)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


@pytest.mark.parametrize("stored,reset,start", [(20, None, 20), (3, None, 10), (70, None, 70),
                                                (None, "SMALLEST", 10), (None, None, 50), (None, "largest", 50)])
def test_start_positions(spark, stored, reset, start):
    rows = [("g", "t", 0, stored)] if stored is not None else [("other", "t", 0, 5)]
    stored_df = spark.createDataFrame(rows, "group_id string, topic string, partition_id int, next_offset bigint")
    pos = {(r["topic"], r["partition_id"]): r["next_offset"]
           for r in offsets.start_positions(_log(spark), stored_df, "g", reset=reset).collect()}
    assert pos[("t", 0)] == start
    assert pos[("t", 1)] == (10 if (reset or "").lower() == "smallest" else 50)


def test_commit_ledger_upserts(spark, scratch_dir):
    stored = spark.createDataFrame(
        [("g", "t", 0, 20), ("g", "t", 0, 20), ("h", "t", 0, 5), ("g", "u", 0, 6)],
        "group_id string, topic string, partition_id int, next_offset bigint",
    )
    ledger = f"{scratch_dir}/ledger"
    offsets.init_ledger(stored, ledger)
    records = offsets.resume_from_offsets(_log(spark), stored, "g", topics=["t"])
    offsets.commit_positions(records.filter(F.col("msg_offset") < 30), "g", ledger)
    offsets.commit_positions(records.filter(F.col("msg_offset") >= 30), "g", ledger)
    got = sorted(tuple(r) for r in offsets.read_ledger(spark, ledger).collect())
    assert got == [("g", "t", 0, 50), ("g", "u", 0, 6), ("h", "t", 0, 5)]


def test_offset_blocks_bound_each_partition(spark):
    blocks = offsets.offset_blocks(_log(spark), 7).toPandas()
    per = blocks.groupby(["block", "topic", "partition_id"]).size()
    assert per.max() <= 7
    first = blocks[(blocks.topic == "t") & (blocks.partition_id == 0)].sort_values("msg_offset")
    assert list(first.block[:8]) == [0] * 7 + [1]
    assert (first.block.diff().fillna(0) >= 0).all()


def test_word_count_job_resumes_from_the_ledger_and_restarts(spark, scratch_dir):
    log, ledger, src = _log(spark), f"{scratch_dir}/ledger", f"{scratch_dir}/in"
    schema = "group_id string, topic string, partition_id int, next_offset bigint"
    # t/0 has lost the records before 10, u/0 is read from 6 on, t/1 was never read and starts at its end
    offsets.init_ledger(spark.createDataFrame([("g", "t", 0, 3), ("g", "u", 0, 6), ("h", "t", 1, 12)], schema), ledger)
    start = None
    for part in (F.col("msg_offset") < 25, F.col("msg_offset") >= 25, F.lit(False)):
        log.where(part).coalesce(1).write.mode("append").parquet(src)
        records = sources.stream_files(spark, src, MESSAGE_SCHEMA, "parquet", 1)
        start = messages.count_message_words(spark, records, log, ledger, f"{scratch_dir}/out", f"{scratch_dir}/ck", "g", start)
    found = {r["token"]: r["count"] for r in messages.word_totals(spark, f"{scratch_dir}/out").collect()}
    assert found == Counter(f"w{o % 3}" for o in range(10, 50)) + Counter({"z": 2})
    after = {tuple(r) for r in offsets.read_ledger(spark, ledger).collect()}
    assert after == {("g", "t", 0, 50), ("g", "t", 1, 50), ("g", "u", 0, 8), ("h", "t", 1, 12)}
    first = {tuple(r) for r in offsets.read_ledger(spark, ledger, start).where("group_id = 'g'").collect()}
    assert first == {("g", "t", 0, 10), ("g", "t", 1, 50), ("g", "u", 0, 6)}


def test_the_newest_ledger_version_is_found_by_number(spark, scratch_dir):
    schema = "group_id string, topic string, partition_id int, next_offset bigint"
    offsets.init_ledger(spark.createDataFrame([("g", "t", 0, 0)], schema), scratch_dir)
    for i in range(1, 12):
        assert offsets.add_version(spark.createDataFrame([("g", "t", 0, i)], schema), scratch_dir) == i - 1
    assert [r["next_offset"] for r in offsets.read_ledger(spark, scratch_dir).collect()] == [11]
