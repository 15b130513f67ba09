"""Parsing delimited and JSON records, loading tables, and sink round trips."""

from __future__ import annotations

import os

import pytest

from loomkit.context import fresh_table_name
from loomkit.sinks import files as sink
from loomkit.sources import files as src


def test_delimited_people(spark):
    # made-up person lines, including broken ones
    lines = spark.createDataFrame(
        [(1, "1,Ann,30"), (2, '2,"Lee, Jo",41'), (3, "3,Zoë, 7 "), (4, "4,Bob,\\N"), (5, ""), (6, "6,Al"),
         (7, "7,Cy,20,extra"), (8, "8,Di,forty"), (9, ",,")],
        "line_id bigint, value string",
    )
    got = {r["line_id"]: (r["id"], r["name"], r["age"]) for r in src.parse_delimited(lines, ",").collect()}
    assert got == {
        1: ("1", "Ann", 30), 2: ("2", '"Lee', None), 3: ("3", "Zoë", 7), 4: ("4", "Bob", None),
        5: ("", None, None), 6: ("6", "Al", None), 7: ("7", "Cy", 20), 8: ("8", "Di", None), 9: (None, None, None),
    }


def test_json_scores(spark):
    lines = spark.createDataFrame(
        [(1, '{"name":"a","classNum":1,"score":85}'), (2, '{"name":"b","classNum":2,"score":"85"}'),
         (3, '{"name":"c","classNum":3,"score":80.5}'), (4, '{"classNum":3,"score":null,"teacher":"t"}'),
         (5, '{"name":"f","clas'), (6, "   "), (7, "[1]"), (8, '{"name":5,"classNum":1,"score":1}')],
        "line_id bigint, value string",
    )
    got = {r["line_id"]: tuple(r)[1:] for r in src.parse_json_records(lines).collect()}
    assert got == {
        1: ("a", 1, 85, False), 2: ("b", 2, None, False), 3: ("c", 3, None, False), 4: (None, 3, None, False),
        5: (None, None, None, True), 7: (None, None, None, True), 8: (None, 1, 1, False),
    }


def test_load_delimited_table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "people.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("1,Ann,30\n\\N,Bob,\\N\n\n3,Cy\n")
    name = fresh_table_name("people")
    rows = sorted((tuple(r) for r in src.load_delimited_table(spark, name, path).collect()), key=repr)
    assert rows == sorted([("1", "Ann", 30), (None, "Bob", None), ("", None, None), ("3", "Cy", None)], key=repr)
    with pytest.raises(Exception):
        src.load_delimited_table(spark, name, path)
    assert {f.rsplit(".", 1)[-1] for f in spark.table(name).inputFiles()} == {"csv"}


def test_text_table_keeps_odd_values_apart(spark, scratch_dir):
    # made-up names that could be taken for quotes, escapes, line ends or missing values
    names = ['"', '""', 'a"b', '"a b"', "\\", "\\n", "N", " x ", "", "null", "a\tb", "a\rb", "\r", "é", "#", "\\\\N", '\\"']
    spark.createDataFrame([(f"{i},{n},{i}",) for i, n in enumerate(names)], "value string").write.text(f"{scratch_dir}/in")
    table = src.load_delimited_table(spark, fresh_table_name("odd_names"), f"{scratch_dir}/in")
    assert {r["age"]: r["name"] for r in table.collect()} == dict(enumerate(names))


def test_file_sinks_round_trip(spark, scratch_dir):
    rows = spark.createDataFrame(
        [("Ann", 1, 90), ('Lee, "Jo"', 2, 85), ("Zoë", None, 99), ("", 1, 81)], "name string, classNum bigint, score bigint"
    )
    expected = sorted(tuple(r) for r in rows.collect())
    sink.write_json(rows, f"{scratch_dir}/json")
    assert sorted(tuple(r) for r in spark.read.schema(rows.schema).json(f"{scratch_dir}/json").collect()) == expected
    sink.write_parquet(rows, f"{scratch_dir}/pq")
    sink.write_default(rows, f"{scratch_dir}/default")
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch_dir}/default").collect()) == expected
    sink.write_csv(rows, f"{scratch_dir}/csv")
    back = spark.read.schema(rows.schema).option("escape", '"').csv(f"{scratch_dir}/csv")
    def norm(r):
        return tuple(None if v == "" else v for v in r)

    assert sorted((norm(r) for r in back.collect()), key=repr) == sorted((norm(r) for r in expected), key=repr)
    sink.write_text(rows, "name", f"{scratch_dir}/text")
    assert sorted(r[0] for r in spark.read.text(f"{scratch_dir}/text").collect()) == sorted(r[0] for r in expected)
    sink.write_partitioned(rows, f"{scratch_dir}/parts", ["classNum"])
    folders = sorted(d for d in os.listdir(f"{scratch_dir}/parts") if d.startswith("classNum="))
    assert folders == ["classNum=1", "classNum=2", "classNum=__HIVE_DEFAULT_PARTITION__"]
    with pytest.raises(Exception):
        sink.write_json(rows, f"{scratch_dir}/json")


def test_table_sinks(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "name string, n int")
    name = fresh_table_name("saved")
    sink.write_table(rows, name)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [("a", 1), ("a", 1), ("b", 2)]
    with pytest.raises(Exception):
        sink.write_table(rows, name)
    target = fresh_table_name("by_day")
    spark.sql(f"CREATE TABLE {target} (who string, pt string) USING parquet PARTITIONED BY (pt)")
    sink.append_table_partitions(
        spark.createDataFrame([("2026-03-03", "x"), ("2026-03-02", "y")], "pt string, who string"), target
    )
    got = sorted(tuple(r) for r in spark.table(target).select("who", "pt").collect())
    assert got == [("x", "2026-03-03"), ("y", "2026-03-02")]


def test_partitioned_writes_make_one_file_per_small_value(spark, scratch_dir):
    rows = spark.range(1000).repartition(8).selectExpr("id", "id % 3 AS part")
    target = f"{scratch_dir}/few-files"
    sink.write_partitioned(rows, target, ["part"])
    names = {r["f"] for r in spark.read.json(target).selectExpr("input_file_name() AS f").distinct().collect()}
    assert len(names) == 3
