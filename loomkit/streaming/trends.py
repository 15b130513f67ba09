"""What a line stream is about: the most frequent tokens of sliding windows.

The stream keeps one count per hour and token in Spark's state store. A sliding
window is the sum of its hours, so a line changes one count, not one per window,
and the same counts serve windows of any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loomkit.functions.text import split_fields
from loomkit.streaming.counts import changed_rows_writer

HOURLY_COUNTS = "hour timestamp, token string, count bigint, epoch bigint"


def hourly_counts_writer(lines: DataFrame, path: str, checkpoint: str, lateness: str | None = None, sep: str = ",") -> DataStreamWriter:
    """Counts the tokens of ``value`` per UTC hour of ``arrived_at``.

    Lines count however late they come, so all hours stay in the state. With
    ``lateness``, for example ``"2 days"``, older hours are final and leave it.
    """
    if lateness:
        lines = lines.withWatermark("arrived_at", lateness)
    hour = F.window("arrived_at", "1 hour")
    tokens = lines.select("arrived_at", F.explode(split_fields("value", sep)).alias("token"))
    counts = tokens.groupBy(hour.alias("hour"), "token").count()
    return changed_rows_writer(counts.select("hour.start", "token", "count").withColumnRenamed("start", "hour"), path, checkpoint)


def trending_tokens(spark: SparkSession, path: str, hours: int = 6, n: int = 10) -> DataFrame:
    """The ``n`` most frequent tokens of each window, from what :func:`hourly_counts_writer` has stored so far.

    Windows are ``hours`` long and start at every full hour. Ties go by token.
    """
    changes = spark.read.schema(HOURLY_COUNTS).parquet(path)
    latest = changes.groupBy("hour", "token").agg(F.max_by("count", "epoch").alias("count"))
    starts = F.transform(F.sequence(F.lit(0), F.lit(hours - 1)), lambda i: F.timestamp_seconds(F.unix_seconds("hour") - i * 3600))
    sums = latest.withColumn("window_start", F.explode(starts)).groupBy("window_start", "token").agg(F.sum("count").alias("count"))
    rank = F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("count"), "token"))
    return sums.withColumn("rank", rank).where(F.col("rank") <= n).select("window_start", "rank", "token", "count")
