"""Token jobs over ``word_lines`` (comma-separated tokens per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.context import fresh_folder, read_table
from loomkit.operators import relational as rel
from loomkit.operators import words


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of the stream lines with their positions."""
    return words.tokenize(read_table(spark, tables_dir, "word_lines").select("line_id", "value"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comma-separated token of each line."""
    return word_tokens(spark, tables_dir)


def sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token over all lines."""
    tokens = word_tokens(spark, tables_dir).withColumn("one", F.lit(1))
    return rel.sum_by_key(tokens, "token", "one")


def routed_word_count(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Count tokens, route totals to three buckets by word length and write one
    text file of ``(word,count)`` lines per bucket."""
    target = target or fresh_folder(spark, "routed-counts")
    routed = words.routed_counts(words.token_counts(word_tokens(spark, tables_dir)))
    words.write_routed(routed, target)
    return words.read_routed(spark, target)


def left_join_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence, marked when the token is blocklisted."""
    blocked = read_table(spark, tables_dir, "blocked_tokens")
    out = rel.left_join_lookup(word_tokens(spark, tables_dir), blocked, "token", "blocked")
    return out.select("line_id", "pos", "token", "blocked")


def exclude_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences whose token is not blocklisted."""
    blocked = read_table(spark, tables_dir, "blocked_tokens")
    return rel.exclude_keys(word_tokens(spark, tables_dir), blocked, "token").select("line_id", "pos", "token")


# ------------------------------------------------------------------ SQL forms

# Comma tokens with positions, trailing empty tokens dropped (DuckDB)
WORD_TOKENS_SQL = """
SELECT line_id, unnest(range(len(f)))::INTEGER AS pos, unnest(f) AS token
FROM (SELECT line_id,
             CASE WHEN value = '' THEN ['']
                  WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(value, ','), ',') END AS f
      FROM word_lines)
"""

TOKEN_COUNTS_SQL = f"SELECT token, count(*) AS count FROM ({WORD_TOKENS_SQL}) GROUP BY token"

ROUTED_TOKEN_COUNTS_SQL = f"""
SELECT token AS word,
       CASE length(token) WHEN 5 THEN 1 WHEN 6 THEN 2 ELSE 0 END::INTEGER AS bucket,
       count(*) AS count, '(' || token || ',' || count(*)::VARCHAR || ')' AS line
FROM ({WORD_TOKENS_SQL}) GROUP BY token
"""

BLOCKLIST_MARKED_TOKENS_SQL = f"""
SELECT t.line_id, t.pos, t.token, CASE WHEN b.token IS NOT NULL THEN true END AS blocked
FROM ({WORD_TOKENS_SQL}) t LEFT JOIN (SELECT DISTINCT token FROM blocked_tokens) b ON t.token = b.token
"""

UNBLOCKED_TOKENS_SQL = f"""
SELECT line_id, pos, token FROM ({WORD_TOKENS_SQL}) t
WHERE NOT EXISTS (SELECT 1 FROM blocked_tokens b WHERE b.token = t.token)
"""
