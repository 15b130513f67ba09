"""Writing to relational database tables over JDBC.

Writes propagate errors (nothing is swallowed). JDBC appends are
at-least-once if a task is retried, so jobs that must not duplicate rows
write into a fresh table or key their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

SAVE_MODES = ("error", "errorifexists", "append", "overwrite", "ignore")


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "error",
               properties: dict[str, str] | None = None) -> None:
    """Create and fill ``table``. ``error`` fails when it exists, ``append``
    adds rows, ``overwrite`` replaces them, ``ignore`` leaves an existing
    table untouched."""
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {SAVE_MODES}")
    df.write.mode(mode).jdbc(url, table, properties=properties or {})


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                num_partitions: int | None = None, properties: dict[str, str] | None = None) -> None:
    """Insert rows into an existing table in batches of ``batch_size`` per
    connection; ``num_partitions`` caps concurrent connections."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    if num_partitions:
        props["numPartitions"] = str(num_partitions)
    df.write.mode("append").jdbc(url, table, properties=props)
