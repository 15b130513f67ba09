"""Record-cleaning jobs: ragged video rows and user rows to cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomkit.context import fresh_folder, read_table
from loomkit.operators import cleaning, videos


def video_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw video record lines."""
    return read_table(spark, tables_dir, "video_lines")


def filter_complete_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video records with at least nine fields, unchanged."""
    return cleaning.filter_complete_records(video_lines(spark, tables_dir)).select("line_id", "value")


def normalize_video_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete video records rewritten to the nine-field-plus-related form."""
    return cleaning.normalize_video_records(video_lines(spark, tables_dir).select("line_id", "value"))


def clean_video_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Clean the video records into seven sorted text files; return the folder read back."""
    target = target or fresh_folder(spark, "clean-video")
    cleaning.clean_video_job(video_lines(spark, tables_dir), target)
    return spark.read.text(target, lineSep="\n")


def video_category_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos, views and mean rating per normalised category."""
    return cleaning.video_category_views(video_lines(spark, tables_dir))


def video_category_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which categories the related-video links lead to from each category."""
    return videos.video_category_links(videos.newest_videos(video_lines(spark, tables_dir)))


def video_link_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos ranked by the links that lead to them."""
    return videos.video_link_rank(videos.newest_videos(video_lines(spark, tables_dir)))


def user_lines_to_cells(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Turn user records into cells, store them, and return the stored cells."""
    target = target or fresh_folder(spark, "user-cells")
    cells = cleaning.user_cells(read_table(spark, tables_dir, "user_lines"))
    cleaning.write_wide_cells(cells, target)
    return spark.read.parquet(target).select("row_key", "family", "qualifier", "value")


# ------------------------------------------------------------------ SQL forms

# Tab fields, trailing empty fields dropped, '' -> [''] (DuckDB)
_TAB_FIELDS_SQL = """
CASE WHEN value = '' THEN ['']
     WHEN rtrim(value, chr(9)) = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(value, chr(9)), chr(9)) END
"""

COMPLETE_VIDEO_RECORDS_SQL = f"""
SELECT line_id, value FROM (SELECT line_id, value, {_TAB_FIELDS_SQL} AS f FROM video_lines)
WHERE len(f) >= 9
"""

NORMALIZED_VIDEO_RECORDS_SQL = f"""
SELECT line_id,
       array_to_string(f[1:3], chr(9)) || chr(9) || replace(f[4], ' ', '') || chr(9)
       || array_to_string(f[5:9], chr(9)) || chr(9) || array_to_string(f[10:], '&') AS value
FROM (SELECT line_id, {_TAB_FIELDS_SQL} AS f FROM video_lines)
WHERE len(f) >= 9
"""

NORMALIZED_VIDEO_LINES_SQL = f"SELECT value FROM ({NORMALIZED_VIDEO_RECORDS_SQL})"

USER_CELLS_SQL = """
WITH u AS (
  SELECT line_id, raw,
         CASE WHEN value = '' THEN 1
              ELSE len(raw) - coalesce(list_position(list_reverse(list_transform(raw, lambda x: x <> '')), true),
                                       len(raw) + 1) + 1 END AS n
  FROM (SELECT line_id, value, string_split(value, '::') AS raw FROM user_lines)),
cells AS (
  SELECT line_id, raw[1] AS row_key,
         unnest(['f1', 'f1', 'f2', 'f2']) AS family,
         unnest(['gender', 'age', 'position', 'code']) AS qualifier,
         unnest([raw[2], raw[3], raw[4], raw[5]]) AS val
  FROM u WHERE n >= 5)
SELECT row_key, family, qualifier, arg_max(val, line_id) AS value
FROM cells GROUP BY row_key, family, qualifier
"""

VIDEO_CATEGORY_VIEWS_SQL = f"""
SELECT replace(f[4], ' ', '') AS category, count(*) AS videos,
       sum(TRY_CAST(f[6] AS BIGINT))::BIGINT AS views, avg(TRY_CAST(f[7] AS DOUBLE)) AS mean_rating
FROM (SELECT {_TAB_FIELDS_SQL} AS f FROM video_lines) WHERE len(f) >= 9 GROUP BY 1
"""

_NEWEST_VIDEOS_SQL = f"""
SELECT f[1] AS video_id, replace(f[4], ' ', '') AS category,
       list_filter(list_distinct(f[10:]), lambda r: r <> '' AND r <> f[1]) AS related
FROM (SELECT arg_max(f, line_id) AS f
      FROM (SELECT line_id, {_TAB_FIELDS_SQL} AS f FROM video_lines) WHERE len(f) >= 9 AND f[1] <> '' GROUP BY f[1])
"""

VIDEO_CATEGORY_LINKS_SQL = f"""
WITH v AS ({_NEWEST_VIDEOS_SQL}),
l AS (SELECT category AS from_category, unnest(related) AS video_id FROM v),
c AS (SELECT l.from_category, v.category AS to_category, count(*) AS links
      FROM l LEFT JOIN v USING (video_id) GROUP BY ALL)
SELECT *, links / sum(links) OVER (PARTITION BY from_category) AS share FROM c
"""
