"""File and catalog-table sinks.

Every sink keeps Spark's default save mode, ``errorifexists``: writing to an
existing folder or table fails and changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_text(df: DataFrame, col: str, path: str) -> None:
    """Write one string column as UTF-8 text lines."""
    df.select(F.col(col).alias("value")).write.mode("errorifexists").text(path)


def add_empty_text_files(spark: SparkSession, path: str, n: int) -> None:
    """Add ``n`` text files without lines to a folder: Spark writes none for empty partitions."""
    for _ in range(n):
        spark.createDataFrame([], "value string").write.mode("append").text(path)


def text_files(spark: SparkSession, path: str) -> list[str]:
    """The text files under ``path``, empty ones included."""
    return spark.read.schema("value string").text(path).inputFiles()


def write_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines (NULL fields are omitted from a line)."""
    df.write.mode("errorifexists").json(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write Parquet."""
    df.write.mode("errorifexists").parquet(path)


def write_default(df: DataFrame, path: str) -> None:
    """Write with the session's default format (Parquet unless configured)."""
    df.write.mode("errorifexists").save(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV without a header; values holding separators or quotes are quoted, outer white space stays."""
    df.write.mode("errorifexists").csv(
        path, header=False, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def write_table(df: DataFrame, name: str) -> None:
    """Save a new managed catalog table; fails when it exists."""
    df.write.mode("errorifexists").saveAsTable(name)


def write_partitioned(df: DataFrame, path: str, cols: Sequence[str], fmt: str = "json") -> None:
    """One directory per value of ``cols``, with few files in each.

    Rows of one value are brought together first; adaptive execution splits
    values that are too large for one task.
    """
    df.hint("rebalance", *[F.col(c) for c in cols]).write.mode("errorifexists").partitionBy(*cols).format(fmt).save(path)


def append_table_partitions(df: DataFrame, table: str) -> None:
    """Append rows to an existing partitioned table, each into its own partition.

    ``insertInto`` matches columns by position, so the rows are first put in
    the table's column order (partition columns last). Rows of one partition
    are brought together, so that a partition gets few files.
    """
    columns = df.sparkSession.catalog.listColumns(table)
    together = [F.col(c.name) for c in columns if c.isPartition]
    df.select(*[c.name for c in columns]).hint("rebalance", *together).write.insertInto(table)
