"""Data-movement jobs: round trips through files and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.context import fresh_folder, fresh_table_name, read_table
from loomkit.operators.weblog import parse_access_log
from loomkit.plans.people import SCORE_ROWS_SQL, person_rows, score_rows
from loomkit.sinks import files as sink

SCORE_THRESHOLD = 80
SCORE_SCHEMA = "name string, classNum bigint, score bigint"


def high_scores(spark: SparkSession, tables_dir: str, threshold: int = SCORE_THRESHOLD) -> DataFrame:
    """``name, classNum, score`` of score rows above ``threshold`` (NULL scores out)."""
    return score_rows(spark, tables_dir).filter(F.col("score") > threshold).select("name", "classNum", "score")


def export_scores(rows: DataFrame, folder: str, table: str) -> dict[str, str]:
    """Write ``rows`` to every supported sink under ``folder`` and to ``table``.

    The rows are computed once, for the Parquet output, which feeds the
    others. Returns where each output went. Each sink fails if its target exists.
    """
    targets = {
        "text": f"{folder}/names_text",
        "json": f"{folder}/json",
        "parquet": f"{folder}/parquet",
        "default": f"{folder}/default_format",
        "csv": f"{folder}/csv",
        "by_class": f"{folder}/json_by_class",
        "by_class_name": f"{folder}/json_by_class_and_name",
        "table": table,
    }
    sink.write_parquet(rows, targets["parquet"])
    rows = rows.sparkSession.read.schema(rows.schema).parquet(targets["parquet"])
    sink.write_text(rows, "name", targets["text"])
    sink.write_json(rows, targets["json"])
    sink.write_default(rows, targets["default"])
    sink.write_csv(rows, targets["csv"])
    sink.write_table(rows, table)
    sink.write_partitioned(rows, targets["by_class"], ["classNum"])
    sink.write_partitioned(rows, targets["by_class_name"], ["classNum", "name"])
    return targets


def score_filter_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep scores above 80 and save them to text, JSON, Parquet, the default
    format, CSV, a managed table and partitioned JSON; return the saved rows."""
    rows = high_scores(spark, tables_dir)
    targets = export_scores(rows, fresh_folder(spark, "score-export"), fresh_table_name("high_scores"))
    return spark.read.parquet(targets["parquet"])


def write_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw access-log lines as UTF-8 text to a new folder and read them back."""
    target = fresh_folder(spark, "text")
    sink.write_text(read_table(spark, tables_dir, "access_lines"), "value", target)
    return spark.read.text(target, lineSep="\n")


def write_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the parsed score records as JSON lines and read them back with the same schema."""
    rows = score_rows(spark, tables_dir)
    target = fresh_folder(spark, "json")
    sink.write_json(rows, target)
    return spark.read.schema(rows.schema).json(target).select(*rows.columns)


def write_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the parsed log as Parquet and through the default format; read Parquet back."""
    rows = parse_access_log(read_table(spark, tables_dir, "access_lines"))
    folder = fresh_folder(spark, "parquet")
    sink.write_parquet(rows, f"{folder}/parquet")
    sink.write_default(rows, f"{folder}/default_format")
    return spark.read.parquet(f"{folder}/parquet")


def write_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write person rows as headerless CSV (quoted where needed) and read them back."""
    rows = person_rows(spark, tables_dir)
    target = fresh_folder(spark, "csv")
    sink.write_csv(rows, target)
    return spark.read.schema(rows.schema).option("header", False).option("escape", '"').csv(target)


def write_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the high scores as a new managed table and read the table back."""
    name = fresh_table_name("high_scores")
    sink.write_table(high_scores(spark, tables_dir), name)
    return spark.table(name)


def write_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write high scores as JSON partitioned by ``classNum``; rows per directory."""
    target = fresh_folder(spark, "by-class")
    sink.write_partitioned(high_scores(spark, tables_dir), target, ["classNum"])
    back = spark.read.schema(SCORE_SCHEMA).json(target)
    return back.groupBy("classNum").agg(F.count(F.lit(1)).alias("rows"))


# ------------------------------------------------------------------ SQL forms

ALL_LOG_LINES_SQL = "SELECT value FROM access_lines"

HIGH_SCORES_SQL = f"SELECT name, classNum, score FROM ({SCORE_ROWS_SQL}) WHERE score > 80"

HIGH_SCORE_ROWS_PER_CLASS_SQL = f"SELECT classNum, count(*) AS rows FROM ({HIGH_SCORES_SQL}) GROUP BY classNum"
