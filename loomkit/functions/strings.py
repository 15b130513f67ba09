"""Case and concatenation functions, usable from DataFrames and SQL.

All are native expressions (no Python per row) and return NULL for NULL
input instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_upper(col: Column | str) -> Column:
    """Full Unicode upper case (``straße`` gives ``STRASSE``)."""
    return F.upper(_col(col))


def to_lower(col: Column | str) -> Column:
    """Unicode lower case, independent of the machine's locale settings."""
    return F.lower(_col(col))


def upper_or_null(col: Column | str) -> Column:
    """Upper case, with NULL and the empty string both giving NULL."""
    return F.upper(F.nullif(_col(col), F.lit("")))


def concat_swapped(a: Column | str, b: Column | str) -> Column:
    """``b`` followed by ``a``; NULL when either is NULL."""
    return F.concat(_col(b), _col(a))


# SQL names and bodies of the functions made callable by name in SQL.
SQL_FUNCTIONS = {
    "low2Up": "upper(s)",
    "up2low": "lower(s)",
}


def register_sql_functions(spark: SparkSession, functions: dict[str, str] | None = None) -> None:
    """Register string functions as session SQL functions of one argument ``s``.

    They are SQL functions, so Catalyst inlines their bodies and they run as
    native expressions.
    """
    for name, body in (functions or SQL_FUNCTIONS).items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING RETURN {body}"
        )
