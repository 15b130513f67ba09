"""Relational and keyed basics: grouping, cogroup, positions, routing."""

from __future__ import annotations

import os
import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from loomkit.operators import relational as rel
from loomkit.operators import words
from loomkit.plans import people


def test_cogroup_and_grouping_match_plain_dicts(spark):
    rng = random.Random(12)
    sides = [[(rng.choice("abcdefé"), rng.randrange(4)) for _ in range(n)] for n in (40, 9)]
    left, right = (spark.createDataFrame(rows, "key string, val int") for rows in sides)

    def values(rows, key):
        return sorted(v for k, v in rows if k == key)

    keys = {key for rows in sides for key, _ in rows}
    together = rel.cogroup_values(left, right, "key", "val", "val", "l", "r").collect()
    assert {r["key"]: (r["l"], r["r"]) for r in together} == {key: tuple(values(rows, key) for rows in sides) for key in keys}
    grouped = rel.group_values(rel.union_all(left, right), "key", "val").collect()
    assert {r["key"]: r["vals"] for r in grouped} == {key: values(sum(sides, []), key) for key in keys}


def test_group_values_skips_nulls(spark):
    df = spark.createDataFrame([("a", None), ("a", 3), ("b", None)], "key string, val bigint")
    assert {r["key"]: r["vals"] for r in rel.group_values(df, "key", "val").collect()} == {"a": [3], "b": []}


def test_position_matches_row_number(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([None, 18, 30, 31, 45, 45, 70])) for i in range(3000)]
    df = spark.createDataFrame(rows, "line_id bigint, age int").repartition(7)
    order = (F.col("age").desc_nulls_last(), F.col("line_id").asc())
    got = sorted((r["line_id"], r["pos"]) for r in rel.with_position(df, order).collect())
    brute = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    assert got == sorted((r["line_id"], r["pos"]) for r in brute.collect())


def test_routed_words_lie_in_the_file_of_their_length(spark, scratch_dir):
    rng = random.Random(13)
    text = rng.choices(["fig", "grape", "melon", "quince", "cherry", "ümlaut", "apricot", "é" * 5, ""], k=60)
    lines = spark.createDataFrame([(1, ";".join([*text, "end"]))], "line_id bigint, value string")
    target = os.path.join(scratch_dir, "routed")
    words.write_routed(words.routed_counts(words.token_counts(words.tokenize(lines, sep=";"))), target)
    for bucket, lengths in enumerate([{0, 3, 7}, {5}, {6}]):
        folder = os.path.join(target, f"bucket={bucket}")
        (file,) = [f for f in os.listdir(folder) if f.startswith("part-")]
        with open(os.path.join(folder, file), encoding="utf-8") as fh:
            assert set(fh.read().splitlines()) == {f"({w},{n})" for w, n in Counter([*text, "end"]).items() if len(w) in lengths}


def test_lookup_marks_and_anti_join(spark):
    tokens = spark.createDataFrame([(1, 0, "a"), (1, 1, "?"), (2, 0, " ?"), (2, 1, "")], "line_id bigint, pos int, token string")
    blocked = spark.createDataFrame([("?",), ("!",)], "token string")
    marks = {(r["line_id"], r["pos"]): r["blocked"] for r in rel.left_join_lookup(tokens, blocked, "token", "blocked").collect()}
    assert marks == {(1, 0): None, (1, 1): True, (2, 0): None, (2, 1): None}
    kept = {(r["line_id"], r["pos"]) for r in rel.exclude_keys(tokens, blocked, "token").collect()}
    assert kept == {(1, 0), (2, 0), (2, 1)}


def test_sql_over_views_leaves_the_callers_views_alone(spark):
    spark.range(3).createOrReplaceTempView("basket")
    basket = spark.createDataFrame([("fig", 3), ("plum", 5), ("fig", 4)], "fruit string, n int")
    price = spark.createDataFrame([("fig", 2)], "fruit string, cents int")
    sql = """SELECT b.fruit, b.total * p.cents AS cost FROM (SELECT fruit, sum(n) AS total FROM basket GROUP BY fruit) b
             JOIN price p ON p.fruit = b.fruit WHERE b.total > (SELECT min(n) FROM basket)"""
    found = rel.sql_over_views(spark, sql, basket=basket, price=price)
    assert [tuple(r) for r in found.collect()] == [("fig", 14)]
    assert spark.table("basket").count() == 3 and not spark.catalog.tableExists("price")
    spark.catalog.dropTempView("basket")


def test_views_and_functions_over_known_rows(spark, scratch_dir):
    log = '1.1.1.1 - - [02/Mar/2026:00:00:00 +0000] "GET /x HTTP/1.1" {} 5 "-" "agent"'
    spark.createDataFrame([(1, log.format(404)), (2, log.format(200)), (3, log.format(500))], "line_id bigint, value string").write.parquet(f"{scratch_dir}/access_lines.parquet")
    values = ["1,Zoë,40", "2,straße,40", "3,Al,29", None]
    spark.createDataFrame(list(enumerate(values)), "line_id bigint, value string").write.parquet(f"{scratch_dir}/person_lines.parquet")
    assert [tuple(r) for r in people.sql_over_views(spark, scratch_dir).select("age", "people", "error_requests").collect()] == [(40, 2, 2)]
    cases = {r["line_id"]: tuple(r)[1:] for r in people.sql_functions_job(spark, scratch_dir).collect()}
    assert cases == {0: (values[0], "1,ZOË,40", "1,zoë,40"), 1: (values[1], "2,STRASSE,40", "2,straße,40"), 2: (values[2], "3,AL,29", "3,al,29"), 3: (None, None, None)}
