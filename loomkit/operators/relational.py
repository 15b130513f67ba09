"""Relational and keyed basics over DataFrames.

These are thin on purpose: each is the DataFrame call a Spark user would
write, with the choices that matter at scale made explicit (map-side partial
aggregation, broadcast only behind a size check, no single-partition windows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.context import ensure_checkpoint_dir

# Lookup tables up to this many rows are broadcast; larger ones are shuffled.
BROADCAST_ROWS = 1_000_000


def project(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Pick columns by name or expression."""
    return df.select(*cols)


def derive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add or replace column ``name``."""
    return df.withColumn(name, expr)


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows where ``predicate`` is true (NULL counts as false)."""
    return df.filter(predicate)


def count_where(df: DataFrame, predicate: Column | str, name: str = "n") -> DataFrame:
    """One row: how many rows satisfy ``predicate``."""
    return df.filter(predicate).agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Row count per group; NULL is its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def sum_by_key(df: DataFrame, key: str, value: str | Column, name: str = "count") -> DataFrame:
    """Sum per key, combined map-side before the shuffle."""
    value = F.col(value) if isinstance(value, str) else value
    return df.groupBy(key).agg(F.sum(value).cast("bigint").alias(name))


def sort_rows(df: DataFrame, *order: Column) -> DataFrame:
    """Global sort (range-partitioned, so it scales with the data)."""
    return df.orderBy(*order)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    A window without PARTITION BY would move every row to one task. Instead
    the rows are range-sorted, tagged with ``monotonically_increasing_id``
    (partition index in the high bits, row index within the partition in the
    low bits, both following the sort), and shifted by the row count of all
    earlier partitions. That table has one row per partition and is the only
    thing broadcast. ``order`` should be total (end with a unique column) for
    positions to be reproducible. The column carries the order, so the result
    is not sorted once more.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # the ids must not change between the two uses below: a reliable
    # checkpoint fixes them (and survives the loss of an executor)
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
        .drop("_part", "_offset", "_mid")
    )


def first_rows(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-k, planned without a full sort)."""
    return df.orderBy(*order).limit(n) if order else df.limit(n)


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _counted_values(df: DataFrame, key: str, value: str) -> DataFrame:
    """Distinct ``(key, value)`` pairs with their multiplicity, combined
    map-side, so a key repeated in a third of the rows costs one row per
    distinct value instead of one per occurrence in the shuffle."""
    return df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))


def _expand_sorted(pairs: Column) -> Column:
    """Sorted array of ``(value, count)`` structs back to a sorted array of
    values with duplicates."""
    return F.flatten(F.transform(F.sort_array(pairs), lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))


def group_values(df: DataFrame, key: str, value: str, name: str = "vals") -> DataFrame:
    """All non-NULL values of each key, sorted, duplicates kept.

    Values are counted per ``(key, value)`` before the shuffle; only distinct
    values travel to the key's task, and the array is expanded there. The
    output row of a key still holds all of its values: that is the result.
    """
    counted = _counted_values(df, key, value)
    pair = F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))
    return counted.groupBy(key).agg(_expand_sorted(F.collect_list(pair)).alias(name))


def cogroup_values(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_value: str,
    right_value: str,
    left_name: str,
    right_name: str,
) -> DataFrame:
    """One row per key of either side with both sides' values as sorted arrays.

    A side without the key gives an empty array, never NULL. Each side is
    counted per ``(key, value)`` first, then both are tagged, unioned and
    grouped once, so there is one shuffle of distinct pairs.
    """
    lt = left.schema[left_value].dataType
    rt = right.schema[right_value].dataType
    lc = _counted_values(left, key, left_value).select(
        F.col(key), F.col(left_value).alias("_l"), F.lit(None).cast(rt).alias("_r"), "_n"
    )
    rc = _counted_values(right, key, right_value).select(
        F.col(key), F.lit(None).cast(lt).alias("_l"), F.col(right_value).alias("_r"), "_n"
    )
    lpair = F.when(F.col("_l").isNotNull(), F.struct(F.col("_l").alias("v"), F.col("_n").alias("n")))
    rpair = F.when(F.col("_r").isNotNull(), F.struct(F.col("_r").alias("v"), F.col("_n").alias("n")))
    return (
        lc.unionByName(rc)
        .groupBy(key)
        .agg(
            _expand_sorted(F.collect_list(lpair)).alias(left_name),
            _expand_sorted(F.collect_list(rpair)).alias(right_name),
        )
    )


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Name DataFrames as temporary views and run ``sql`` over them.

    The names hold for this statement only; the caller's own views come back.
    """
    views = {table.name.lower() for table in spark.catalog.listTables() if table.isTemporary}
    hidden = {name: spark.table(name) for name in frames if name.lower() in views}
    try:
        for name, frame in frames.items():
            frame.createOrReplaceTempView(name)
        return spark.sql(sql)
    finally:
        for name in frames:
            if name in hidden:
                hidden[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    The row count is measured, so the hint never ships an unbounded table.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def left_join_lookup(df: DataFrame, lookup: DataFrame, key: str, flag: str) -> DataFrame:
    """Every row of ``df`` with ``flag`` true when ``key`` is in ``lookup``, else NULL."""
    marks = lookup.select(F.col(key)).distinct().withColumn(flag, F.lit(True))
    return df.join(broadcast_if_small(marks), key, "left")


def exclude_keys(df: DataFrame, blocklist: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in ``blocklist`` (an anti join)."""
    keys = blocklist.select(F.col(key)).distinct()
    return df.join(broadcast_if_small(keys), key, "left_anti")


def route_by_key(df: DataFrame, key: str, name: str = "bucket") -> DataFrame:
    """Bucket by key length: 5 characters to 1, 6 to 2, anything else to 0."""
    length = F.length(F.col(key))
    return df.withColumn(
        name, F.when(length == 5, 1).when(length == 6, 2).otherwise(0).cast("int")
    )
