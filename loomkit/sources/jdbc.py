"""Reading relational database tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table``, split into ``num_partitions`` parallel range reads of ``column``.

    The bounds only set the stride: the first range also takes values below
    ``lower`` and NULLs, the last takes values above ``upper``, so every row
    is read exactly once whatever the bounds. Without bounds they are taken
    from the table with one ``min``/``max`` query. Filters and column
    selections on the result are pushed into the database's SQL.
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if column is None or not num_partitions or num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    if lower is None or upper is None:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds", properties=props
        ).first()
        if bounds is None or bounds["lo"] is None:
            return spark.read.jdbc(url, table, properties=props)
        lower, upper = int(bounds["lo"]), int(bounds["hi"])
    if upper <= lower:
        upper = lower + 1
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=num_partitions,
        properties=props,
    )
