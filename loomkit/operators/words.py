"""Tokens of comma-separated lines and counts over them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions.text import split_fields
from loomkit.operators.relational import route_by_key
from loomkit.sinks.files import add_empty_text_files, text_files


def tokenize(lines: DataFrame, sep: str = ",", value: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (0-based) and ``token``.

    No trimming or case folding; empty inner tokens are kept, trailing ones
    dropped, and a blank line is one empty token.
    """
    cols = [F.col(c) for c in keep if c in lines.columns]
    return lines.select(*cols, F.posexplode(split_fields(value, sep)).alias("pos", "token"))


def token_counts(tokens: DataFrame, *keys: str) -> DataFrame:
    """Occurrences per token (and ``keys``), combined map-side."""
    return tokens.groupBy(*keys, "token").agg(F.count(F.lit(1)).alias("count"))


def routed_counts(counts: DataFrame) -> DataFrame:
    """``word, bucket, count, line`` with the bucket by word length and a ``(word,count)`` line."""
    routed = route_by_key(counts.withColumnRenamed("token", "word"), "word")
    line = F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("count").cast("string"), F.lit(")"))
    return routed.select("word", "bucket", "count", line.alias("line"))


def write_routed(routed: DataFrame, path: str, buckets: int = 3) -> None:
    """One text file per bucket: rows are hash-partitioned on the bucket before
    a ``partitionBy`` write, so each bucket directory gets exactly one file.
    Buckets without rows get an empty one."""
    (
        routed.repartition("bucket")
        .select("bucket", "line")
        .write.mode("errorifexists")
        .partitionBy("bucket")
        .text(path)
    )
    spark = routed.sparkSession
    filled = {os.path.basename(os.path.dirname(file)) for file in text_files(spark, path)}
    for folder in (f"bucket={bucket}" for bucket in range(buckets)):
        if folder not in filled:
            add_empty_text_files(spark, f"{path}/{folder}", 1)


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    """Routed lines read back, with word and count recovered from each line."""
    lines = spark.read.schema("value string, bucket int").text(path, lineSep="\n")
    parts = r"^\((.*),([0-9]+)\)$"
    return lines.select(
        F.regexp_extract("value", parts, 1).alias("word"),
        "bucket",
        F.regexp_extract("value", parts, 2).cast("bigint").alias("count"),
        F.col("value").alias("line"),
    )
