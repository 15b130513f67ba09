"""Reading a partitioned message log from stored positions, and committing
the next positions after each batch succeeds.

Positions are per ``(group_id, topic, partition_id)``: the next offset to read.
A stored position below the log's earliest offset moves up to it (the records
before it are gone); there is no upper clamp. A partition with no stored
position resets on its own: to the earliest offset when the policy is
``smallest`` (any case), otherwise to the latest (``max + 1``).

The ledger is a folder of versions, one sub-folder per commit, each holding
the whole (small) table of positions; readers take the newest version, found by
its folder's name, and open no other. A commit is written only after the batch's output, so a failed batch commits
nothing and is read again on restart.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators.relational import broadcast_if_small

POSITION_KEY = ("group_id", "topic", "partition_id")
LEDGER_SCHEMA = "group_id string, topic string, partition_id int, next_offset bigint"
LEDGER_VERSION = re.compile(r"/version=(-?\d+)/")


def log_bounds(messages: DataFrame, topics: Sequence[str] | None = None) -> DataFrame:
    """``topic, partition_id, earliest, latest`` of each log partition
    (``latest`` is one past the largest offset). One row per partition."""
    if topics is not None:
        messages = messages.filter(F.col("topic").isin(list(topics)))
    return messages.groupBy("topic", "partition_id").agg(
        F.min("msg_offset").alias("earliest"), (F.max("msg_offset") + 1).alias("latest")
    )


def start_positions(
    messages: DataFrame,
    stored: DataFrame,
    group: str,
    topics: Sequence[str] | None = None,
    reset: str | None = None,
) -> DataFrame:
    """``group_id, topic, partition_id, next_offset``: where ``group`` starts in
    each partition of the log."""
    bounds = log_bounds(messages, topics)
    mine = (
        stored.filter(F.col("group_id") == group)
        .select("topic", "partition_id", "next_offset")
        .dropDuplicates(["topic", "partition_id"])
    )
    from_reset = "earliest" if (reset or "").lower() == "smallest" else "latest"
    start = F.when(
        F.col("next_offset").isNotNull(), F.greatest("next_offset", "earliest")
    ).otherwise(F.col(from_reset))
    return bounds.join(mine, ["topic", "partition_id"], "left").select(
        F.lit(group).alias("group_id"), "topic", "partition_id", start.cast("bigint").alias("next_offset")
    )


def unread_records(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after their partition's start position. The positions
    table has one row per log partition and is broadcast when small."""
    starts = positions.select("topic", "partition_id", F.col("next_offset").alias("_start"))
    return (
        messages.join(broadcast_if_small(starts), ["topic", "partition_id"])
        .filter(F.col("msg_offset") >= F.col("_start"))
        .select("topic", "partition_id", "msg_offset", "msg_key", "value")
    )


def resume_from_offsets(
    messages: DataFrame,
    stored: DataFrame,
    group: str = "wordcount-group",
    topics: Sequence[str] | None = None,
    reset: str | None = None,
    save_positions: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The unread part of the log for ``group``.

    ``save_positions`` first saves the corrected start positions and returns
    them as saved. The log is read from those, so records that arrive meanwhile
    move no start, and a reader that fails later starts from the same place.
    """
    positions = start_positions(messages, stored, group, topics, reset)
    if save_positions is not None:
        positions = save_positions(positions)
    return unread_records(messages, positions)


# ------------------------------------------------------------------ ledger


def init_ledger(stored: DataFrame, path: str) -> None:
    """Write the first version of the ledger from stored positions."""
    rows = stored.select(*POSITION_KEY, "next_offset").dropDuplicates(list(POSITION_KEY))
    rows.write.mode("errorifexists").parquet(f"{path}/version=-1")


def newest_version(spark: SparkSession, path: str) -> int:
    """The number of the ledger's newest version. Files are listed, not opened."""
    files = spark.read.schema(LEDGER_SCHEMA).parquet(path).inputFiles()
    return max(int(LEDGER_VERSION.search(file)[1]) for file in files)


def read_ledger(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One row per group, topic and partition of the ledger's newest or given version."""
    if version is None:
        version = newest_version(spark, path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{path}/version={version}")


def save_start_positions(positions: DataFrame, path: str) -> DataFrame:
    """Put corrected start positions into the ledger and return them as it has them."""
    version = add_version(positions, path)
    saved = read_ledger(positions.sparkSession, path, version)
    return saved.join(positions.select(*POSITION_KEY), list(POSITION_KEY), "left_semi")


def add_version(positions: DataFrame, path: str) -> int:
    """Write the ledger's next version, in which no position is lower than before, and return its number.

    An existing version is never written again, so committing a batch twice, or
    starting a new stream on an old ledger, changes or moves back nothing.
    """
    spark = positions.sparkSession
    newest = newest_version(spark, path)
    merged = read_ledger(spark, path, newest).unionByName(positions).groupBy(*POSITION_KEY).agg(F.max("next_offset").alias("next_offset"))
    merged.write.mode("overwrite").parquet(f"{path}/version={newest + 1}")
    return newest + 1


def commit_positions(read: DataFrame, group: str, path: str) -> None:
    """Upsert ``max(offset) + 1`` per partition read in a batch into the ledger.

    Rows of other groups and of partitions not read keep their values.
    """
    read_pos = read.groupBy("topic", "partition_id").agg((F.max("msg_offset") + 1).alias("next_offset"))
    read_pos = read_pos.select(F.lit(group).alias("group_id"), "topic", "partition_id", "next_offset")
    add_version(read_pos, path)


def committing_writer(
    records: DataFrame,
    group: str,
    ledger: str,
    checkpoint: str,
    write_output: Callable[[DataFrame, int], None],
):
    """A stream writer that writes each batch's output, then commits the next
    positions of the partitions it read. Output first, ledger last: a batch
    that fails commits nothing."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            write_output(batch, epoch_id)
            if not batch.isEmpty():
                commit_positions(batch, group, ledger)
        finally:
            batch.unpersist()

    return records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)


# ---------------------------------------------------------- bounded batches


def offset_blocks(messages: DataFrame, limit: int, name: str = "block") -> DataFrame:
    """Number each record's block: the k-th run of ``limit`` offsets of its
    log partition, counted from the partition's earliest offset.

    Delivering one block number per trigger drains a backlog in batches of at
    most ``limit`` records per partition, oldest first. The per-partition
    earliest offsets form a table with one row per partition.
    """
    earliest = messages.groupBy("topic", "partition_id").agg(F.min("msg_offset").alias("_first"))
    return (
        messages.join(broadcast_if_small(earliest), ["topic", "partition_id"])
        .withColumn(name, ((F.col("msg_offset") - F.col("_first")) / F.lit(limit)).cast("int"))
        .drop("_first")
    )


def numbered_batches_writer(records: DataFrame, path: str, checkpoint: str):
    """A stream writer storing each record with ``batch_no``, the trigger that
    delivered it; a replayed trigger overwrites its own rows.

    Each trigger writes straight into its own folder: a backlog takes many small
    triggers, so what one of them costs decides how long it takes.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.select("topic", "partition_id", "msg_offset").write.mode("overwrite").parquet(f"{path}/batch_no={epoch_id}")

    return records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def read_numbered_batches(spark: SparkSession, path: str) -> DataFrame:
    """Records written by :func:`numbered_batches_writer`."""
    return spark.read.schema("topic string, partition_id int, msg_offset bigint, batch_no bigint").parquet(path)
