"""Jobs that move person rows and reports between files and databases.

They need a reachable database (a JDBC URL and its driver); nothing here
starts one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.context import read_table
from loomkit.functions.text import split_fields
from loomkit.plans.people import person_rows
from loomkit.sinks.jdbc import append_jdbc, write_jdbc
from loomkit.sources.jdbc import scan_jdbc


def split_loadable_people(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Person rows that can be loaded (three fields or more and a valid age)
    and the lines set aside, with why."""
    lines = read_table(spark, tables_dir, "person_lines")
    fields = F.size(split_fields("value", ","))
    people = person_rows(spark, tables_dir).join(lines.select("line_id", fields.alias("_n")), "line_id")
    ok = (F.col("_n") >= 3) & F.col("age").isNotNull()
    loadable = people.filter(ok).select("id", "name", "age")
    set_aside = people.filter(~ok).select(
        "line_id", F.when(F.col("_n") < 3, F.lit("short")).otherwise(F.lit("bad_age")).alias("reason")
    )
    return loadable, set_aside


def person_lines_to_database(spark: SparkSession, tables_dir: str, url: str, table: str,
                             set_aside_path: str, properties: dict[str, str] | None = None,
                             batch_size: int = 1000) -> DataFrame:
    """Append loadable person rows to an existing table in batches; lines with
    a missing or bad age go to ``set_aside_path``. Returns the table."""
    loadable, set_aside = split_loadable_people(spark, tables_dir)
    set_aside.join(read_table(spark, tables_dir, "person_lines"), "line_id").write.mode("errorifexists").parquet(
        set_aside_path
    )
    append_jdbc(loadable, url, table, batch_size, properties=properties)
    return scan_jdbc(spark, url, table, properties)


def database_filter_copy(spark: SparkSession, url: str, source: str, target: str, threshold: int = 30,
                         properties: dict[str, str] | None = None) -> DataFrame:
    """Copy the users older than ``threshold`` into a new table (fails if it
    exists); the filter is pushed into the database's query."""
    older = scan_jdbc(spark, url, source, properties).filter(F.col("age") > threshold)
    write_jdbc(older, url, target, "error", properties)
    return scan_jdbc(spark, url, target, properties)


def report_to_database(report: DataFrame, url: str, table: str, mode: str = "error",
                       properties: dict[str, str] | None = None) -> DataFrame:
    """Write a report table under one of the four save modes; return the table."""
    write_jdbc(report, url, table, mode, properties)
    return scan_jdbc(report.sparkSession, url, table, properties)
