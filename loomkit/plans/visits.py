"""Jobs over the access log that follow visitors from request to request and day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomkit.operators import visits
from loomkit.plans.weblog import PARSED_LOG_SQL, REQUEST_UTC_SQL, parsed_log


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the visitors first seen on a day come back on each later day."""
    return visits.visitor_retention(parsed_log(spark, tables_dir))


def endpoint_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The path that visitors request most often after each path."""
    return visits.endpoint_paths(parsed_log(spark, tables_dir))


# ------------------------------------------------------------------ SQL forms

VISITOR_RETENTION_SQL = f"""
WITH v AS (SELECT DISTINCT ipAddress, CAST({REQUEST_UTC_SQL} AS DATE) AS day FROM ({PARSED_LOG_SQL})),
f AS (SELECT ipAddress, min(day) AS first_day FROM v WHERE day IS NOT NULL GROUP BY ipAddress),
n AS (SELECT first_day, count(*) AS everyone FROM f GROUP BY first_day)
SELECT f.first_day, (v.day - f.first_day)::INTEGER AS days_after, count(*) AS visitors,
       count(*) / any_value(n.everyone) AS share
FROM v JOIN f USING (ipAddress) JOIN n USING (first_day)
WHERE v.day IS NOT NULL GROUP BY 1, 2
"""

ENDPOINT_PATHS_SQL = f"""
WITH r AS (SELECT ipAddress, line_id, epoch({REQUEST_UTC_SQL}) AS ts, endpoint,
                  CAST(responseCode // 100 AS VARCHAR) || 'xx' AS response_class
           FROM ({PARSED_LOG_SQL})),
s AS (SELECT response_class, endpoint AS path, ts, lead(ts) OVER w AS next_ts, lead(endpoint) OVER w AS next_path
      FROM r WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY ipAddress ORDER BY ts, line_id)),
c AS (SELECT response_class, path, next_path, count(*) AS n FROM s WHERE next_ts - ts <= 1800 GROUP BY ALL)
SELECT response_class, path, min({{'n': -n, 'p': next_path}}).p AS next_path, max(n) AS next_count,
       sum(n)::BIGINT AS all_count
FROM c GROUP BY response_class, path
"""
