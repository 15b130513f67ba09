"""Stream sources: files arriving in a folder, message logs, unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lines of a replayed text stream: batch_id is the logical batch delivering them.
WORD_LINE_SCHEMA = "line_id bigint, arrived_at timestamp, value string, batch_id int"

# Records of a partitioned message log.
MESSAGE_SCHEMA = (
    "topic string, partition_id int, msg_offset bigint, msg_key string, value string, msg_ts timestamp"
)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    fmt: str = "parquet",
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows of files as they arrive under ``path``; files present at the start
    are read too. ``files_per_trigger`` bounds each micro-batch (files are
    taken oldest first). ``key=value`` sub-folders fill partition columns
    named in ``schema``."""
    reader = spark.readStream.schema(schema).format(fmt)
    if fmt == "text":
        reader = reader.option("lineSep", "\n")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(path)


def stream_text_files(spark: SparkSession, path: str, files_per_trigger: int | None = None,
                      partition_columns: str = "") -> DataFrame:
    """Lines of text files arriving in a folder, one ``value`` row per line."""
    schema = "value string" + (f", {partition_columns}" if partition_columns else "")
    return stream_files(spark, path, schema, "text", files_per_trigger)


def decode_kafka(records: DataFrame) -> DataFrame:
    """Kafka source rows as ``MESSAGE_SCHEMA``: key and value decoded as UTF-8."""
    return records.select(
        "topic",
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("msg_ts"),
    )


def kafka_messages(spark: SparkSession, servers: str, topics: Sequence[str],
                   max_offsets_per_trigger: int | None = None, starting: str = "earliest") -> DataFrame:
    """Subscribe to Kafka topics, decoded to ``MESSAGE_SCHEMA``."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return decode_kafka(reader.load())


def stream_messages(messages: DataFrame, topics: Sequence[str] | None = None) -> DataFrame:
    """Records of the subscribed ``topics`` (all when None), value as text."""
    out = messages if topics is None else messages.filter(F.col("topic").isin(list(topics)))
    return out.select("topic", "partition_id", "msg_offset", "msg_key", F.col("value").cast("string").alias("value"))


def stream_union(**streams: DataFrame) -> DataFrame:
    """Merge line streams into one, tagging each row with its ``source`` name."""
    tagged = [s.select(F.lit(name).alias("source"), F.col("value")) for name, s in streams.items()]
    out = tagged[0]
    for s in tagged[1:]:
        out = out.unionByName(s)
    return out
