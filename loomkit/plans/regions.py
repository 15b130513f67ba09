"""Login enrichment jobs: IP numbers, region matches, counts and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomkit.context import read_table
from loomkit.functions.ipv4 import ipv4_to_long as ip_number
from loomkit.operators import geo
from loomkit.operators.region_table import flatten_ranges
from loomkit.sinks.files import append_table_partitions
from loomkit.sources.files import scan_table


def logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The login records."""
    return read_table(spark, tables_dir, "logins")


def ip_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The IP ranges with their country and province."""
    return read_table(spark, tables_dir, "ip_ranges")


def ipv4_to_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every login with the 64-bit number of its address."""
    rows = logins(spark, tables_dir)
    return rows.select("logtime", "account_id", "ip", "pt", ip_number("ip").alias("ip_long"))


def enrich_login_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per login and IP range containing its address."""
    return geo.enrich_login_regions(logins(spark, tables_dir), ip_ranges(spark, tables_dir))


def lookup_ip_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every login with the country of its winning range (NULL without one)."""
    rows = logins(spark, tables_dir).select("logtime", "account_id", "ip", "pt")
    return geo.lookup_ip_country(rows, "ip", ip_ranges(spark, tables_dir))


def flatten_ip_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The IP ranges as a clean region table: no overlaps, one region per address."""
    return flatten_ranges(ip_ranges(spark, tables_dir))


def login_counts_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched logins and distinct accounts per day, country and province."""
    return geo.login_counts_by_region(enrich_login_regions(spark, tables_dir))


def unmatched_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins the region match drops, with ``bad_ip`` or ``no_range``."""
    rows = logins(spark, tables_dir).select("logtime", "account_id", "ip", "pt")
    return geo.unmatched_logins(rows, ip_ranges(spark, tables_dir))


def late_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins per day partition and how many of them arrived a day late or more."""
    return geo.late_logins(logins(spark, tables_dir))


def account_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts per day with their matched logins and distinct countries."""
    return geo.account_countries(enrich_login_regions(spark, tables_dir))


def login_regions_job(spark: SparkSession, logins_table: str, ranges_table: str, target_table: str) -> DataFrame:
    """Whole job over catalog tables: match logins to regions and append the
    rows into ``target_table`` (partitioned by ``pt``), each into the partition
    named by its own ``pt``. Returns the target table afterwards."""
    enriched = geo.enrich_login_regions(scan_table(spark, logins_table), scan_table(spark, ranges_table))
    append_table_partitions(enriched, target_table)
    return spark.table(target_table)


# ------------------------------------------------------------------ SQL forms

# IPv4 number of column ip: first four '.'-parts as integers (DuckDB)
_IP_PART_SQL = (
    "CASE WHEN regexp_matches(string_split(ip, '.')[{i}], '^\\s*[+-]?[0-9]+\\s*$') "
    "THEN TRY_CAST(regexp_replace(string_split(ip, '.')[{i}], '\\s', '', 'g') AS BIGINT) END"
)
IP_NUMBER_SQL = (
    "(" + " + ".join(
        f"({_IP_PART_SQL.format(i=i + 1)}) * {256 ** (3 - i)}" for i in range(4)
    ) + ")"
)

LOGIN_IP_NUMBERS_SQL = f"SELECT logtime, account_id, ip, pt, {IP_NUMBER_SQL} AS ip_long FROM logins"

LOGIN_REGION_MATCHES_SQL = f"""
SELECT l.logtime, l.account_id, r.country, r.province, l.pt
FROM ({LOGIN_IP_NUMBERS_SQL}) l
JOIN ip_ranges r ON l.ip_long BETWEEN r.long_ip_start AND r.long_ip_end
"""

LOGIN_COUNTRY_SQL = f"""
SELECT l.logtime, l.account_id, l.ip, l.pt, w.country
FROM ({LOGIN_IP_NUMBERS_SQL}) l
LEFT JOIN (
  SELECT ip_long, max({{'s': r.long_ip_start, 'e': r.long_ip_end, 'c': r.country}}).c AS country
  FROM (SELECT DISTINCT ip_long FROM ({LOGIN_IP_NUMBERS_SQL}) WHERE ip_long IS NOT NULL) d
  JOIN ip_ranges r ON d.ip_long BETWEEN r.long_ip_start AND r.long_ip_end
  GROUP BY ip_long
) w ON l.ip_long = w.ip_long
"""

LOGIN_COUNTS_BY_REGION_SQL = f"""
SELECT pt, country, province, count(*) AS logins, count(DISTINCT account_id) AS accounts
FROM ({LOGIN_REGION_MATCHES_SQL}) GROUP BY pt, country, province
"""

UNMATCHED_LOGINS_SQL = f"""
SELECT logtime, account_id, ip, pt,
       CASE WHEN ip_long IS NULL THEN 'bad_ip' ELSE 'no_range' END AS reason
FROM ({LOGIN_IP_NUMBERS_SQL}) l
WHERE ip_long IS NULL OR NOT EXISTS (
  SELECT 1 FROM ip_ranges r WHERE l.ip_long BETWEEN r.long_ip_start AND r.long_ip_end)
"""

LATE_LOGINS_SQL = """
SELECT pt, count(*) AS logins, count(*) FILTER (WHERE substr(logtime, 1, 10) < pt) AS late_logins
FROM logins GROUP BY pt
"""

ACCOUNT_COUNTRIES_SQL = f"""
SELECT account_id, pt, count(*) AS logins, count(DISTINCT country) AS countries,
       count(DISTINCT country) > 1 AS multi_country
FROM ({LOGIN_REGION_MATCHES_SQL}) WHERE account_id IS NOT NULL GROUP BY account_id, pt
"""

# Regions between neighbouring bounds, joined to the longest runs
FLAT_IP_RANGES_SQL = """
WITH r AS (SELECT * FROM ip_ranges WHERE long_ip_start <= long_ip_end),
p AS (SELECT long_ip_start AS p FROM r UNION SELECT long_ip_end + 1 FROM r),
i AS (SELECT p, lead(p) OVER (ORDER BY p) - 1 AS q FROM p),
w AS (SELECT i.p, i.q, max(struct_pack(s := long_ip_start, e := long_ip_end, cn := country IS NOT NULL, c := country,
                                       pn := province IS NOT NULL, v := province)) AS w
      FROM i JOIN r ON i.p BETWEEN long_ip_start AND long_ip_end GROUP BY i.p, i.q),
f AS (SELECT p, q, w.c AS country, w.v AS province,
             CASE WHEN lag(q) OVER o = p - 1 AND lag(w.c) OVER o IS NOT DISTINCT FROM w.c
                       AND lag(w.v) OVER o IS NOT DISTINCT FROM w.v THEN 0 ELSE 1 END AS new
      FROM w WINDOW o AS (ORDER BY p)),
g AS (SELECT *, sum(new) OVER (ORDER BY p) AS run FROM f)
SELECT min(p) AS long_ip_start, max(q) AS long_ip_end, any_value(country) AS country, any_value(province) AS province
FROM g GROUP BY run
"""
