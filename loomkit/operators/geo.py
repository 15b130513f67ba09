"""Matching IP numbers to closed numeric ranges (country, province).

Spark has no range-join strategy: ``start <= ip AND ip <= end`` alone plans a
nested loop. Here ranges are sorted into levels by their width. A level's
buckets are about as wide as its ranges, so each range lies in a few buckets,
however wide it is, and a bucket holds few ranges unless they overlap. Every
address then looks up one bucket per level in an equi-join. A bucket is one
row with an array of its ranges, so the joins neither repeat nor drop rows of
the address side, which is read once and, with a small range table, never
shuffled.

Inverted ranges (start > end) and ranges with a NULL bound match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.functions.ipv4 import ipv4_to_long

#: Widths of one level differ by at most 2 to this power.
LEVEL_BITS = 4
#: The level of the widest ranges: their buckets hold 2 to this power numbers.
TOP_LEVEL = 60
RANGE_TYPE = "array<struct<long_ip_start: bigint, long_ip_end: bigint, country: string, province: string>>"


def valid_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that can match anything: both bounds set and start <= end."""
    return ranges.filter(
        F.col("long_ip_start").isNotNull()
        & F.col("long_ip_end").isNotNull()
        & (F.col("long_ip_start") <= F.col("long_ip_end"))
    )


def levelled_ranges(ranges: DataFrame) -> DataFrame:
    """Valid ranges with ``_level``: the bits of a bucket at least as wide as the range."""
    width = F.col("long_ip_end").cast("double") - F.col("long_ip_start").cast("double") + 1
    level = F.ceil(F.log2(width) / LEVEL_BITS) * LEVEL_BITS
    return valid_ranges(ranges).withColumn("_level", F.least(level, F.lit(TOP_LEVEL)).cast("int"))


def range_buckets(levelled: DataFrame, level: int) -> DataFrame:
    """One row per bucket of a level: ``_bucket`` and the array ``_ranges`` of all ranges that reach into it."""
    start, end = (F.shiftright(F.col(c), level) for c in ("long_ip_start", "long_ip_end"))
    one_range = F.struct("long_ip_start", "long_ip_end", "country", "province")
    return (
        levelled.filter(F.col("_level") == level)
        .select(F.explode(F.sequence(start, end)).alias("_bucket"), one_range.alias("_range"))
        .groupBy("_bucket")
        .agg(F.collect_list("_range").alias("_ranges"))
    )


def with_matching_ranges(df: DataFrame, ip_number: Column, ranges: DataFrame, broadcast_rows: int = 1_000_000) -> DataFrame:
    """``df`` plus ``_ip`` and ``_matches``, the array of all valid ranges that contain the number.

    The buckets are broadcast if there are at most ``broadcast_rows`` ranges,
    which one count per level shows; otherwise both sides are shuffled.
    """
    levelled = levelled_ranges(ranges)
    sizes = {row["_level"]: row["count"] for row in levelled.groupBy("_level").count().collect()}
    small = sum(sizes.values()) <= broadcast_rows
    out = df.withColumn("_ip", ip_number).withColumn("_matches", F.array().cast(RANGE_TYPE))
    for level in sorted(sizes):
        buckets = range_buckets(levelled, level)
        buckets = F.broadcast(buckets) if small else buckets.hint("shuffle_hash")
        here = F.filter("_ranges", lambda r: F.col("_ip").between(r["long_ip_start"], r["long_ip_end"]))
        matches = F.when(F.col("_ranges").isNull(), F.col("_matches")).otherwise(F.concat("_matches", here))
        out = (
            out.join(buckets, F.shiftright("_ip", level) == F.col("_bucket"), "left")
            .withColumn("_matches", matches)
            .drop("_bucket", "_ranges")
        )
    return out


def enrich_login_regions(logins: DataFrame, ranges: DataFrame, ip: str = "ip") -> DataFrame:
    """One row per (login, containing range): logtime, account_id, country, province, pt.

    Logins without a usable address or without a match give no row;
    overlapping ranges give one row each.
    """
    found = with_matching_ranges(logins, ipv4_to_long(ip), ranges)
    matches = found.select("logtime", "account_id", "pt", F.explode("_matches").alias("_range"))
    return matches.select("logtime", "account_id", "_range.country", "_range.province", "pt")


def with_winning_range(df: DataFrame, ip: str, ranges: DataFrame) -> DataFrame:
    """``df`` plus ``_ip`` (the IP number) and ``_range`` (winning range or NULL).

    The winner is the greatest ``(long_ip_start, long_ip_end, country)``.
    """
    found = with_matching_ranges(df, ipv4_to_long(ip), ranges)
    return found.withColumn("_range", F.array_max("_matches")).drop("_matches")


def lookup_ip_country(df: DataFrame, ip: str, ranges: DataFrame) -> DataFrame:
    """``df`` plus ``country`` of the winning range containing ``ip`` (NULL if none)."""
    out = with_winning_range(df, ip, ranges)
    return out.select(*df.columns, F.col("_range.country").alias("country"))


def unmatched_logins(logins: DataFrame, ranges: DataFrame, ip: str = "ip") -> DataFrame:
    """Logins that the region match drops, with ``reason``.

    ``bad_ip`` when the address gives no number, else ``no_range``.
    """
    out = with_winning_range(logins, ip, ranges)
    return out.filter(F.col("_range").isNull()).select(
        *logins.columns,
        F.when(F.col("_ip").isNull(), F.lit("bad_ip")).otherwise(F.lit("no_range")).alias("reason"),
    )


def login_counts_by_region(enriched: DataFrame) -> DataFrame:
    """Matched logins and distinct accounts per (pt, country, province)."""
    return enriched.groupBy("pt", "country", "province").agg(
        F.count(F.lit(1)).alias("logins"), F.count_distinct("account_id").alias("accounts")
    )


def late_logins(logins: DataFrame) -> DataFrame:
    """Per day partition: logins, and those whose logtime falls on an earlier
    day (they arrived late); logins without a logtime are not late."""
    day = F.substring("logtime", 1, 10)
    return logins.groupBy("pt").agg(
        F.count(F.lit(1)).alias("logins"), F.count(F.when(day < F.col("pt"), 1)).alias("late_logins")
    )


def account_countries(enriched: DataFrame) -> DataFrame:
    """Per account and day: matched logins, distinct countries, and whether
    the account was seen in more than one country that day."""
    return (
        enriched.filter(F.col("account_id").isNotNull())
        .groupBy("account_id", "pt")
        .agg(F.count(F.lit(1)).alias("logins"), F.count_distinct("country").alias("countries"))
        .withColumn("multi_country", F.col("countries") > 1)
    )
