"""Relational jobs over person and score records.

Person rows come from ``person_lines`` (``id,name,age`` text), score rows from
``score_lines`` (JSON lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.context import read_table
from loomkit.functions import strings
from loomkit.operators import relational as rel
from loomkit.sources.files import parse_delimited, parse_json_records

AGE_THRESHOLD = 30


def age_order():
    """Oldest first, NULL ages last, ties by line."""
    return (F.col("age").desc_nulls_last(), F.col("line_id").asc())


def person_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, id, name, age`` parsed by position from comma-separated lines."""
    return parse_delimited(read_table(spark, tables_dir, "person_lines"), ",")


def score_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, name, classNum, score, malformed`` from JSON lines."""
    return parse_json_records(read_table(spark, tables_dir, "score_lines"))


def scan_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person rows parsed by position from the comma-separated lines."""
    return person_rows(spark, tables_dir)


def scan_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score records parsed from JSON lines, with a flag for malformed lines."""
    return score_rows(spark, tables_dir)


def project(spark: SparkSession, tables_dir: str, columns=("name", "age")) -> DataFrame:
    """Person rows reduced to ``line_id`` and the chosen columns."""
    return rel.project(person_rows(spark, tables_dir), "line_id", *columns)


def derive_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person rows with ``age_next`` = age + 1 (NULL on NULL or overflow)."""
    people = rel.project(person_rows(spark, tables_dir), "line_id", "name", "age")
    return rel.derive_column(people, "age_next", F.try_add(F.col("age"), F.lit(1)).cast("int"))


def filter_rows(spark: SparkSession, tables_dir: str, threshold: int = AGE_THRESHOLD) -> DataFrame:
    """Person rows older than ``threshold``; NULL ages are dropped."""
    return rel.filter_rows(person_rows(spark, tables_dir), F.col("age") > threshold)


def count_where(spark: SparkSession, tables_dir: str, threshold: int = AGE_THRESHOLD) -> DataFrame:
    """How many person rows are older than ``threshold``."""
    return rel.count_where(person_rows(spark, tables_dir), F.col("age") > threshold)


def count_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person rows per age, NULL ages as their own group."""
    return rel.count_by(person_rows(spark, tables_dir), "age")


def sort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person rows oldest first (NULL ages last, ties by line), with their position."""
    return rel.with_position(person_rows(spark, tables_dir), age_order())


def first_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` person rows, oldest first."""
    return rel.first_rows(person_rows(spark, tables_dir), n, *age_order())


def name_value_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key, val``: (name, age) of person rows and (name, score) of score rows."""
    people = person_rows(spark, tables_dir).filter(F.col("name").isNotNull())
    scores = score_rows(spark, tables_dir).filter(F.col("name").isNotNull())
    return rel.union_all(
        people.select(F.col("name").alias("key"), F.col("age").cast("bigint").alias("val")),
        scores.select(F.col("name").alias("key"), F.col("score").alias("val")),
    )


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(name, age) and (name, score) pairs stacked into one bag."""
    return name_value_pairs(spark, tables_dir)


def group_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All non-NULL values of each name from the stacked pairs, sorted."""
    return rel.group_values(name_value_pairs(spark, tables_dir), "key", "val")


def cogroup_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name on either side, its person ages and its scores side by side."""
    people = person_rows(spark, tables_dir).filter(F.col("name").isNotNull())
    scores = score_rows(spark, tables_dir).filter(F.col("name").isNotNull())
    return rel.cogroup_values(people, scores, "name", "age", "score", "ages", "scores")


def to_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person names with their full Unicode upper case."""
    p = person_rows(spark, tables_dir)
    return p.select("line_id", "name", strings.to_upper("name").alias("name_upper"))


def to_lower(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person names with their Unicode lower case."""
    p = person_rows(spark, tables_dir)
    return p.select("line_id", "name", strings.to_lower("name").alias("name_lower"))


def upper_or_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person ids upper-cased, with NULL and empty ids giving NULL."""
    p = person_rows(spark, tables_dir)
    return p.select("line_id", "id", strings.upper_or_null("id").alias("id_upper"))


def concat_swapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's name followed directly by its id."""
    p = person_rows(spark, tables_dir)
    return p.select("line_id", strings.concat_swapped("id", "name").alias("joined"))


def sql_functions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register ``low2Up`` and ``up2low`` and apply them to text lines in SQL."""
    strings.register_sql_functions(spark)
    lines = read_table(spark, tables_dir, "person_lines").select("line_id", "value")
    return rel.sql_over_views(
        spark,
        "SELECT line_id, value, low2Up(value) AS upper_value, up2low(value) AS lower_value FROM text_lines",
        text_lines=lines,
    )


# A question over both person rows and parsed requests, with subqueries in
# FROM and in the select list.
PEOPLE_AND_ERRORS_SQL = """
SELECT p.age, count(*) AS people,
       (SELECT count(*) FROM requests r WHERE r.responseCode >= 400) AS error_requests
FROM (SELECT * FROM people WHERE age > 30) p
GROUP BY p.age
"""


def sql_over_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person rows and parsed requests named as views and queried in SQL."""
    from loomkit.operators.weblog import parse_access_log

    requests = parse_access_log(read_table(spark, tables_dir, "access_lines"))
    return rel.sql_over_views(
        spark, PEOPLE_AND_ERRORS_SQL, people=person_rows(spark, tables_dir), requests=requests
    )


# ------------------------------------------------------------------ SQL forms

# Comma fields, trailing empty fields dropped, '' -> [''] (DuckDB)
_COMMA_FIELDS_SQL = """
CASE WHEN value = '' THEN ['']
     WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(value, ','), ',') END
"""

PERSON_ROWS_SQL = f"""
SELECT line_id, f[1] AS id, f[2] AS name,
       CASE WHEN regexp_matches(f[3], '^\\s*[+-]?[0-9]+\\s*$')
            THEN TRY_CAST(regexp_replace(f[3], '\\s', '', 'g') AS INTEGER) END AS age
FROM (SELECT line_id, {_COMMA_FIELDS_SQL} AS f FROM person_lines)
"""

SCORE_ROWS_SQL = """
SELECT line_id,
       CASE WHEN ok AND json_type(value, '$.name') = 'VARCHAR'
            THEN json_extract_string(value, '$.name') END AS name,
       CASE WHEN ok AND json_type(value, '$.classNum') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(value, '$.classNum') AS BIGINT) END AS classNum,
       CASE WHEN ok AND json_type(value, '$.score') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(value, '$.score') AS BIGINT) END AS score,
       NOT ok AS malformed
FROM (SELECT line_id, value,
             CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS ok
      FROM score_lines WHERE regexp_matches(value, '\\S'))
"""

PROJECT_SQL = f"SELECT line_id, name, age FROM ({PERSON_ROWS_SQL})"

DERIVE_COLUMN_SQL = (
    f"SELECT line_id, name, age, TRY_CAST(age::BIGINT + 1 AS INTEGER) AS age_next FROM ({PERSON_ROWS_SQL})"
)

OLDER_THAN_30_SQL = f"SELECT line_id, id, name, age FROM ({PERSON_ROWS_SQL}) WHERE age > 30"

COUNT_OLDER_THAN_30_SQL = f"SELECT count(*) AS n FROM ({PERSON_ROWS_SQL}) WHERE age > 30"

COUNT_BY_AGE_SQL = f"SELECT age, count(*) AS count FROM ({PERSON_ROWS_SQL}) GROUP BY age"

SORTED_PEOPLE_SQL = f"""
SELECT line_id, id, name, age,
       row_number() OVER (ORDER BY age DESC NULLS LAST, line_id ASC) AS pos
FROM ({PERSON_ROWS_SQL})
"""

FIRST_10_PEOPLE_SQL = f"""
SELECT line_id, id, name, age FROM ({PERSON_ROWS_SQL})
ORDER BY age DESC NULLS LAST, line_id ASC LIMIT 10
"""

NAME_VALUE_PAIRS_SQL = f"""
SELECT name AS key, CAST(age AS BIGINT) AS val FROM ({PERSON_ROWS_SQL}) WHERE name IS NOT NULL
UNION ALL
SELECT name AS key, score AS val FROM ({SCORE_ROWS_SQL}) WHERE name IS NOT NULL
"""

GROUPED_VALUES_SQL = f"""
SELECT key, list_sort(list_filter(list(val), lambda x: x IS NOT NULL)) AS vals
FROM ({NAME_VALUE_PAIRS_SQL}) GROUP BY key
"""

COGROUPED_AGES_AND_SCORES_SQL = f"""
SELECT name, list_sort(list_filter(list(age), lambda x: x IS NOT NULL)) AS ages,
       list_sort(list_filter(list(score), lambda x: x IS NOT NULL)) AS scores
FROM (SELECT name, age, CAST(NULL AS BIGINT) AS score FROM ({PERSON_ROWS_SQL}) WHERE name IS NOT NULL
      UNION ALL
      SELECT name, CAST(NULL AS INTEGER) AS age, score FROM ({SCORE_ROWS_SQL}) WHERE name IS NOT NULL)
GROUP BY name
"""

UPPER_IDS_OR_NULL_SQL = (
    f"SELECT line_id, id, upper(nullif(id, '')) AS id_upper FROM ({PERSON_ROWS_SQL})"
)

NAME_THEN_ID_SQL = f"SELECT line_id, name || id AS joined FROM ({PERSON_ROWS_SQL})"

# Person rows as a delimited-text table reads them: \N is NULL in any column
PERSON_TABLE_SQL = f"""
SELECT CASE WHEN f[1] <> '\\N' THEN f[1] END AS id,
       CASE WHEN f[2] <> '\\N' THEN f[2] END AS name,
       CASE WHEN regexp_matches(f[3], '^\\s*[+-]?[0-9]+\\s*$')
            THEN TRY_CAST(regexp_replace(f[3], '\\s', '', 'g') AS INTEGER) END AS age
FROM (SELECT {_COMMA_FIELDS_SQL} AS f FROM person_lines)
"""
