"""Values, counts and positions that must survive files, triggers and repeats."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from loomkit.functions.text import split_fields
from loomkit.operators import weblog
from loomkit.plans import weblog as weblog_jobs
from loomkit.sinks.files import write_csv, write_text
from loomkit.sources.files import parse_json_records, scan_text
from loomkit.streaming import offsets


def test_text_keeps_carriage_returns_and_csv_keeps_outer_blanks(spark, scratch_dir):
    df = spark.createDataFrame([("a\rb",), (" Ann ",)], "value string")
    write_text(df, "value", f"{scratch_dir}/text")
    assert {r[0] for r in scan_text(spark, f"{scratch_dir}/text").collect()} == {"a\rb", " Ann "}
    write_csv(df.where("value = ' Ann '"), f"{scratch_dir}/csv")
    assert spark.read.csv(f"{scratch_dir}/csv").first()[0] == " Ann "


@pytest.mark.parametrize("line", ['{"name":"a"} x', '{"name":"a"}{"name":"b"}', '{"name":"a"},{"name":"b"}', '["a"]'])
def test_only_a_single_object_is_well_formed_json(spark, line):
    rows = parse_json_records(spark.createDataFrame([(line,), ('{"name":"a"}',)], "value string"), keep=()).collect()
    assert [(r["name"], r["malformed"]) for r in rows] == [(None, True), ("a", False)]


def test_long_runs_of_separators_split_in_linear_time(spark):
    df = spark.createDataFrame([("a" + " " * 40_000 + "b",)], "value string")
    split_fields_once = df.select(F.size(split_fields("value", " ")))
    split_fields_once.collect()
    began = time.time()
    assert split_fields_once.first()[0] == 40_001
    assert time.time() - began < 5


def test_the_ledger_never_moves_back(spark, scratch_dir):
    ledger = f"{scratch_dir}/ledger"
    schema = "group_id string, topic string, partition_id int, next_offset bigint"
    offsets.init_ledger(spark.createDataFrame([("g", "t", 0, 2)], schema), ledger)
    log = spark.createDataFrame([("t", 0, i) for i in range(10)], "topic string, partition_id int, msg_offset bigint")
    for read in (log, log, log.where("msg_offset < 5")):
        offsets.commit_positions(read, "g", ledger)
        assert [r["next_offset"] for r in offsets.read_ledger(spark, ledger).collect()] == [10]


def test_daily_reports_take_the_largest_sizes_and_stop_before_writing(spark, scratch_dir):
    line = '1.2.3.4 - - [02/Mar/2026:00:00:00 +0000] "GET /a HTTP/1.1" 200 9223372036854775807 "-" "x"'
    lines = spark.createDataFrame([(line,)] * 3, "value string")
    summary = weblog.daily_summary(weblog.parse_access_log(lines, keep=()))
    daily = weblog.daily_reports_from_summary(summary)["t_contentSizeInfo"].first()
    assert tuple(daily) == tuple(weblog.content_size_report(weblog.parse_access_log(lines, keep=())).first())
    written = []
    with pytest.raises(ValueError, match="t_url"):
        weblog.daily_log_reports(lines, None, lambda name, df: written.append(name), lambda name: name == "t_url", scratch_dir)
    assert not written and weblog_jobs.daily_log_reports
