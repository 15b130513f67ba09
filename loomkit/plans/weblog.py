"""Web-log jobs over the ``access_lines`` table (and ``ip_ranges``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.context import fresh_folder, fresh_table_name, read_table
from loomkit.operators import weblog as ops
from loomkit.operators.geo import lookup_ip_country
from loomkit.plans.regions import IP_NUMBER_SQL
from loomkit.sinks.files import write_table

# Run day used by the stored report jobs; the reports are labelled the day before.
AS_OF = "2026-03-10"


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw access-log lines."""
    return read_table(spark, tables_dir, "access_lines")


def parsed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed request table of the valid lines."""
    return ops.parse_access_log(access_lines(spark, tables_dir))


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request table: one row per valid line."""
    return parsed_log(spark, tables_dir)


def filter_valid_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines, unchanged."""
    return ops.filter_valid_log_lines(access_lines(spark, tables_dir)).select("line_id", "value")


def rejected_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that fail the grammar, kept apart for inspection."""
    return ops.rejected_log_lines(access_lines(spark, tables_dir)).select("line_id", "value")


def content_size_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, largest and smallest response size over valid lines."""
    return ops.content_size_report(parsed_log(spark, tables_dir), AS_OF)


def traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and exact unique visitors over valid lines."""
    return ops.traffic_report(parsed_log(spark, tables_dir), AS_OF)


def status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests per response code."""
    return ops.status_report(parsed_log(spark, tables_dir), AS_OF)


def method_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests per HTTP method."""
    return ops.method_report(parsed_log(spark, tables_dir), AS_OF)


def top_url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent referrer values of valid lines, placeholder included."""
    return ops.top_url_report(parsed_log(spark, tables_dir), AS_OF)


def page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many raw lines there are, malformed and blank ones included."""
    return ops.page_views(access_lines(spark, tables_dir))


def unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct first fields of the raw lines."""
    return ops.unique_visitors(access_lines(spark, tables_dir))


def top_referrers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent raw referrer fields, placeholder left out."""
    return ops.top_referrers(access_lines(spark, tables_dir))


def extract_field(spark: SparkSession, tables_dir: str, index: int = 0) -> DataFrame:
    """Field ``index`` of every raw line long enough to have it."""
    return ops.extract_field(access_lines(spark, tables_dir), index)


def drop_placeholder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw referrer fields without the placeholder."""
    return ops.drop_placeholder(extract_field(spark, tables_dir, 10), "field")


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct client address of the valid lines once."""
    return ops.distinct_values(parsed_log(spark, tables_dir), "ipAddress")


def approx_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct client addresses of the valid lines."""
    return ops.approx_unique_visitors(parsed_log(spark, tables_dir))


def approx_visitors_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct client addresses per response code."""
    return ops.approx_visitors_by_status(parsed_log(spark, tables_dir))


def traffic_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and exact unique visitors per country of the client address.

    Lines are first counted per address (map-side, so a dominant crawler
    costs one row per task); only the distinct addresses meet the range
    lookup, and each address row then carries its page views into the
    country totals.
    """
    log = parsed_log(spark, tables_dir).select("ipAddress")
    per_address = log.groupBy("ipAddress").agg(F.count(F.lit(1)).alias("pv"))
    ranges = read_table(spark, tables_dir, "ip_ranges")
    with_country = lookup_ip_country(per_address, "ipAddress", ranges)
    return with_country.groupBy("country").agg(
        F.sum("pv").cast("bigint").alias("pv"), F.count(F.lit(1)).alias("uv")
    )


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and unique visitors per UTC hour of the request's own time."""
    return ops.hourly_traffic(parsed_log(spark, tables_dir))


def late_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file, lines whose request time is before the file's hour."""
    log = ops.parse_access_log(access_lines(spark, tables_dir), keep=("line_id", "file_name"))
    return ops.late_log_lines(log)


def referrer_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per referrer host among valid lines."""
    return ops.referrer_hosts(parsed_log(spark, tables_dir))


def top_endpoints_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most requested paths per response class among valid lines."""
    return ops.top_endpoints_by_status(parsed_log(spark, tables_dir))


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per client address, split at 30 minutes without requests."""
    return ops.visitor_sessions(parsed_log(spark, tables_dir))


def referrer_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per entry referrer host and how many of them go on to a POST."""
    return ops.referrer_conversion(parsed_log(spark, tables_dir))


def daily_log_reports(
    spark: SparkSession, tables_dir: str, as_of: str = AS_OF, database: str | None = None
) -> DataFrame:
    """Whole daily job: parse once, write five report tables, return their sizes.

    Tables go into ``database`` (a new one when None), as managed tables that
    must not exist yet.
    """
    if database is None:
        database = fresh_table_name("weblog_reports")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def write(name: str, df: DataFrame) -> None:
        write_table(df, f"{database}.{name}")

    def exists(name: str) -> bool:
        return spark.catalog.tableExists(f"{database}.{name}")

    summary_path = fresh_folder(spark, "daily-summary")
    return ops.daily_log_reports(access_lines(spark, tables_dir), as_of, write, exists, summary_path)


# ------------------------------------------------------------------ SQL forms

_PATTERN_SQL = ops.LOG_PATTERN.replace("'", "''")
_FIELD_NAMES_SQL = ", ".join(f"'{name}'" for name, _, _ in ops.LOG_FIELDS)
_REPORT_DAY_SQL = f"CAST(DATE '{AS_OF}' - INTERVAL 1 DAY AS DATE)"

PARSED_LOG_SQL = f"""
SELECT line_id, f.ipAddress, f.clientId, f.userId, f.serverTime, f.method, f.endpoint,
       f.protocol, TRY_CAST(f.responseCode AS INTEGER) AS responseCode,
       TRY_CAST(f.contentSize AS BIGINT) AS contentSize, f.url, f.clientBrowser
FROM (SELECT line_id, regexp_extract(value, '{_PATTERN_SQL}', [{_FIELD_NAMES_SQL}]) AS f
      FROM access_lines WHERE regexp_matches(value, '{_PATTERN_SQL}'))
"""

VALID_LOG_LINES_SQL = f"""
SELECT line_id, value FROM access_lines WHERE regexp_matches(value, '{_PATTERN_SQL}')
"""

REJECTED_LOG_LINES_SQL = f"""
SELECT line_id, value FROM access_lines
WHERE value IS NULL OR NOT regexp_matches(value, '{_PATTERN_SQL}')
"""

CONTENT_SIZE_REPORT_SQL = f"""
SELECT {_REPORT_DAY_SQL} AS time, avg(contentSize)::DOUBLE AS avg_contentSize,
       max(contentSize) AS max_contentSize, min(contentSize) AS min_contentSize
FROM ({PARSED_LOG_SQL})
"""

TRAFFIC_REPORT_SQL = f"""
SELECT {_REPORT_DAY_SQL} AS time, count(*) AS pv, count(DISTINCT ipAddress) AS uv
FROM ({PARSED_LOG_SQL})
"""

STATUS_REPORT_SQL = f"""
SELECT {_REPORT_DAY_SQL} AS time, responseCode AS code, count(*) AS count
FROM ({PARSED_LOG_SQL}) GROUP BY responseCode
"""

METHOD_REPORT_SQL = f"""
SELECT {_REPORT_DAY_SQL} AS time, method, count(*) AS count
FROM ({PARSED_LOG_SQL}) GROUP BY method
"""

TOP_URL_REPORT_SQL = f"""
SELECT url, count(*) AS count, {_REPORT_DAY_SQL} AS time
FROM ({PARSED_LOG_SQL}) GROUP BY url ORDER BY count DESC, url ASC LIMIT 5
"""

PAGE_VIEWS_SQL = "SELECT count(*) AS pv FROM access_lines"

UNIQUE_VISITORS_SQL = (
    "SELECT count(DISTINCT split_part(value, ' ', 1)) AS uv FROM access_lines"
)

# Fields split on single spaces, trailing empty fields dropped, '' -> ['']
_SPACE_FIELDS_SQL = """
CASE WHEN value = '' THEN ['']
     WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(value, ' '), ' ') END
"""

TOP_REFERRERS_SQL = f"""
SELECT fields[11] AS referrer, count(*) AS count
FROM (SELECT {_SPACE_FIELDS_SQL} AS fields FROM access_lines)
WHERE len(fields) > 10 AND fields[11] <> '"-"'
GROUP BY 1 ORDER BY count DESC, referrer ASC LIMIT 5
"""

FIRST_FIELD_SQL = f"""
SELECT line_id, fields[1] AS field
FROM (SELECT line_id, {_SPACE_FIELDS_SQL} AS fields FROM access_lines)
WHERE len(fields) > 0
"""

REFERRER_FIELD_WITHOUT_PLACEHOLDER_SQL = f"""
SELECT line_id, fields[11] AS field
FROM (SELECT line_id, {_SPACE_FIELDS_SQL} AS fields FROM access_lines)
WHERE len(fields) > 10 AND fields[11] <> '"-"'
"""

DISTINCT_CLIENTS_SQL = f"SELECT DISTINCT ipAddress FROM ({PARSED_LOG_SQL})"

TRAFFIC_BY_COUNTRY_SQL = f"""
WITH lines AS (SELECT ipAddress AS ip FROM ({PARSED_LOG_SQL})),
numbered AS (SELECT ip, {IP_NUMBER_SQL} AS ip_long FROM lines),
winners AS (
  SELECT ip_long, max({{'s': r.long_ip_start, 'e': r.long_ip_end, 'c': r.country}}).c AS country
  FROM (SELECT DISTINCT ip_long FROM numbered WHERE ip_long IS NOT NULL) d
  JOIN ip_ranges r ON d.ip_long BETWEEN r.long_ip_start AND r.long_ip_end
  GROUP BY ip_long)
SELECT w.country, count(*) AS pv, count(DISTINCT n.ip) AS uv
FROM numbered n LEFT JOIN winners w ON n.ip_long = w.ip_long
GROUP BY w.country
"""

# UTC time of serverTime: local part shifted by its own offset (DuckDB)
REQUEST_UTC_SQL = """
(try_strptime(split_part(serverTime, ' ', 1), '%d/%b/%Y:%H:%M:%S')
 - (CASE WHEN substr(serverTime, -5, 1) = '-' THEN -1 ELSE 1 END)
   * (TRY_CAST(substr(serverTime, -4, 2) AS INTEGER) * 60 + TRY_CAST(substr(serverTime, -2, 2) AS INTEGER))
   * INTERVAL 1 MINUTE)
"""

HOURLY_TRAFFIC_SQL = f"""
SELECT strftime(date_trunc('hour', {REQUEST_UTC_SQL}), '%Y-%m-%d %H:00') AS hour,
       count(*) AS pv, count(DISTINCT ipAddress) AS uv
FROM ({PARSED_LOG_SQL}) GROUP BY 1
"""

LATE_LOG_LINES_SQL = f"""
WITH t AS (
  SELECT a.file_name, {REQUEST_UTC_SQL.replace("serverTime", "p.serverTime")} AS ts,
         try_strptime(regexp_extract(a.file_name, '(\\d{{4}}-\\d{{2}}-\\d{{2}}-\\d{{2}})\\.log$', 1), '%Y-%m-%d-%H') AS start
  FROM ({PARSED_LOG_SQL}) p JOIN access_lines a ON a.line_id = p.line_id)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE ts < start) AS late_lines,
       max(floor(epoch(start - ts) / 3600)) FILTER (WHERE ts < start)::BIGINT AS max_lag_hours
FROM t WHERE ts IS NOT NULL AND start IS NOT NULL GROUP BY file_name
"""

REFERRER_HOSTS_SQL = f"""
SELECT nullif(regexp_extract(url, '{ops.REFERRER_HOST_PATTERN}', 1), '') AS host, count(*) AS requests
FROM ({PARSED_LOG_SQL}) GROUP BY 1
"""

TOP_ENDPOINTS_BY_STATUS_SQL = f"""
SELECT status_class, rank::INTEGER AS rank, endpoint, count FROM (
  SELECT status_class, endpoint, count,
         row_number() OVER (PARTITION BY status_class ORDER BY count DESC, endpoint ASC) AS rank
  FROM (SELECT CAST(responseCode // 100 AS VARCHAR) || 'xx' AS status_class, endpoint, count(*) AS count
        FROM ({PARSED_LOG_SQL}) GROUP BY 1, 2))
WHERE rank <= 5
"""

VISITOR_SESSIONS_SQL = f"""
WITH e AS (SELECT ipAddress, {REQUEST_UTC_SQL} AS ts FROM ({PARSED_LOG_SQL})),
f AS (SELECT ipAddress, ts,
             CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts - lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS new
      FROM e WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY ipAddress ORDER BY ts)),
g AS (SELECT ipAddress, ts,
             sum(new) OVER (PARTITION BY ipAddress ORDER BY ts, new DESC ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT ipAddress, strftime(min(ts), '%Y-%m-%d %H:%M:%S') AS session_start,
       strftime(max(ts), '%Y-%m-%d %H:%M:%S') AS session_end, count(*) AS pages,
       epoch(max(ts) - min(ts))::BIGINT AS duration_s
FROM g GROUP BY ipAddress, sid
"""

DAILY_REPORT_SIZES_SQL = f"""
WITH p AS ({PARSED_LOG_SQL})
SELECT 't_contentSizeInfo' AS report_table, {_REPORT_DAY_SQL} AS time, 1::BIGINT AS rows_written
UNION ALL SELECT 't_uv_pv', {_REPORT_DAY_SQL}, 1::BIGINT
UNION ALL SELECT 't_responseCode', {_REPORT_DAY_SQL}, count(DISTINCT responseCode) FROM p
UNION ALL SELECT 't_url', {_REPORT_DAY_SQL}, least(count(DISTINCT url), 5) FROM p
UNION ALL SELECT 't_method', {_REPORT_DAY_SQL}, count(DISTINCT method) FROM p
"""

REFERRER_CONVERSION_SQL = f"""
WITH e AS (SELECT ipAddress, epoch({REQUEST_UTC_SQL}) AS ts, url,
                  CASE WHEN method = 'POST' THEN 1 ELSE 0 END AS post
           FROM ({PARSED_LOG_SQL})),
f AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800 THEN 1 ELSE 0 END AS new
      FROM e WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY ipAddress ORDER BY ts)),
g AS (SELECT *, sum(new) OVER (PARTITION BY ipAddress ORDER BY ts, new DESC ROWS UNBOUNDED PRECEDING) AS sid FROM f),
s AS (SELECT ipAddress, sid, min({{'t': ts, 'u': url}}) AS first, max(post) AS posted FROM g GROUP BY ipAddress, sid)
SELECT nullif(regexp_extract(first.u, '{ops.REFERRER_HOST_PATTERN}', 1), '') AS host, count(*) AS sessions,
       sum(posted)::BIGINT AS converted, (sum(posted) / count(*))::DOUBLE AS share
FROM s GROUP BY 1
"""
