"""Message-log jobs over ``messages`` and ``stored_offsets``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.context import fresh_folder, read_table
from loomkit.streaming import counts, offsets, runner

DEFAULT_GROUP = "wordcount-group"


def resume_from_offsets(
    spark: SparkSession, tables_dir: str, group: str = DEFAULT_GROUP, topics=None, reset: str | None = None,
    ledger: str | None = None,
) -> DataFrame:
    """Unread records for ``group``; the corrected start positions go to the
    offsets ledger first (a new one from ``stored_offsets`` when None)."""
    stored = read_table(spark, tables_dir, "stored_offsets")
    if ledger is None:
        ledger = fresh_folder(spark, "offsets-ledger")
        offsets.init_ledger(stored, ledger)
    return offsets.resume_from_offsets(
        read_table(spark, tables_dir, "messages"),
        offsets.read_ledger(spark, ledger),
        group,
        topics,
        reset,
        save_positions=lambda p: offsets.save_start_positions(p, ledger),
    )


RESUMED_RECORDS_SQL = """
WITH bounds AS (
  SELECT topic, partition_id, min(msg_offset) AS earliest, max(msg_offset) + 1 AS latest
  FROM messages GROUP BY topic, partition_id),
mine AS (
  SELECT DISTINCT topic, partition_id, next_offset FROM stored_offsets WHERE group_id = 'wordcount-group'),
starts AS (
  SELECT b.topic, b.partition_id,
         CASE WHEN m.next_offset IS NOT NULL THEN greatest(m.next_offset, b.earliest) ELSE b.latest END AS s
  FROM bounds b LEFT JOIN mine m ON b.topic = m.topic AND b.partition_id = m.partition_id)
SELECT r.topic, r.partition_id, r.msg_offset, r.msg_key, r.value
FROM messages r JOIN starts s ON r.topic = s.topic AND r.partition_id = s.partition_id
WHERE r.msg_offset >= s.s
"""


def count_message_words(
    spark: SparkSession, records: DataFrame, log: DataFrame, ledger: str, out: str, checkpoint: str,
    group: str = DEFAULT_GROUP, start_version: int | None = None,
) -> int:
    """Count the tokens of all records that ``group`` has not read, batch by batch, until none is left.

    ``records`` streams the message log, ``log`` is the same log as a table.
    The first run puts the group's corrected start positions into the ledger and
    returns the number of that version. Later runs on the same ``checkpoint``
    need it as ``start_version``: the checkpoint knows what was read since, and a
    batch that is written again must find the same records. Counts go to ``out``
    (see :func:`word_totals`); next positions are committed after each batch.
    """
    if start_version is None:
        stored = offsets.read_ledger(spark, ledger)
        start_version = offsets.add_version(offsets.start_positions(log, stored, group), ledger)
    starts = offsets.read_ledger(spark, ledger, start_version).where(F.col("group_id") == group)

    def write_counts(batch: DataFrame, epoch_id: int) -> None:
        counts.write_batch_counts(counts.stream_tokens(batch, batch_col=None), epoch_id, out, None)

    unread = offsets.unread_records(records, starts)
    runner.run_available(spark, offsets.committing_writer(unread, group, ledger, checkpoint, write_counts))
    return start_version


def word_totals(spark: SparkSession, out: str) -> DataFrame:
    """``token, count`` over all batches that :func:`count_message_words` wrote."""
    return counts.read_batch_counts(spark, out).groupBy("token").agg(F.sum("count").cast("bigint").alias("count"))
