"""Access-log validation, parsing and reports on hand-written lines."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loomkit.context import fresh_table_name
from loomkit.operators import weblog as ops
from loomkit.sinks.files import write_table

LINES = [
    '10.0.0.1 - - [01/Jan/2024:00:00:01 +0000] "GET /a HTTP/1.1" 200 100 "http://example.com/x" "UA 1"',
    '10.0.0.1 - - [01/Jan/2024:00:00:02 +0000] "POST /b HTTP/1.1" 404 50 "-" "UA 1"',
    '10.0.0.2 - - [01/Jan/2024:00:00:03 +0000] "GET /a HTTP/1.1" 304 - "http://example.com/x" "UA 2"',
    '10.0.0.3 - - [01/Jan/2024:00:00:04 +0000] "-" 400 0 "-" "-"',
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(list(enumerate(LINES, 1)), "line_id bigint, value string")


def test_raw_metrics(lines):
    assert ops.page_views(lines).first()["pv"] == 4
    assert ops.unique_visitors(lines).first()["uv"] == 3
    top = [tuple(r) for r in ops.top_referrers(lines).collect()]
    assert top == [('"http://example.com/x"', 2)]


def test_parsed_reports(lines):
    log = ops.parse_access_log(lines)
    assert sorted(r["line_id"] for r in log.collect()) == [1, 2]
    size = ops.content_size_report(log, "2024-01-02").first()
    assert (size["time"], size["avg_contentSize"], size["max_contentSize"], size["min_contentSize"]) == (
        dt.date(2024, 1, 1), 75.0, 100, 50)
    traffic = ops.traffic_report(log, "2024-01-02").first()
    assert (traffic["pv"], traffic["uv"]) == (2, 1)
    urls = [(r["url"], r["count"]) for r in ops.top_url_report(log, "2024-01-02").collect()]
    assert urls == [('"-"', 1), ('"http://example.com/x"', 1)]


def test_fields_verbatim_and_oversized_size(spark):
    line = ('::1 id u [02/Mar/2026:00:00:01 -0500] "get /p?q=1 HTTP/2" 200 99999999999999999999 "-" '
            '"agent with \\"quotes\\""')
    df = spark.createDataFrame([(1, line)], "line_id bigint, value string")
    row = ops.parse_access_log(df).first()
    assert row["ipAddress"] == "::1" and row["method"] == "get"
    assert row["serverTime"] == "02/Mar/2026:00:00:01 -0500"
    assert row["contentSize"] is None and row["responseCode"] == 200
    assert row["clientBrowser"] == '"agent with \\"quotes\\""'


def test_valid_and_rejected_split_the_input(spark, lines):
    extra = spark.createDataFrame([(5, ""), (6, "junk"), (7, None)], "line_id bigint, value string")
    all_lines = lines.unionByName(extra)
    valid = {r[0] for r in ops.filter_valid_log_lines(all_lines).collect()}
    rejected = {r[0] for r in ops.rejected_log_lines(all_lines).collect()}
    assert valid == {1, 2} and rejected == {3, 4, 5, 6, 7}


_token = st.text(alphabet="abcXYZ019-._/:?=\x00é", min_size=1, max_size=6)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(_token, _token, st.integers(100, 599), st.integers(0, 10**21),
                          st.text(alphabet='ab "\x00 ', max_size=8)), min_size=1, max_size=8))
def test_one_pass_parse_matches_per_field_regex(spark, parts):
    # made-up lines, some with the separator character and line terminators inside
    lines = [
        (i, f'{a} - {b} [01/Jan/2024:00:00:0{i % 10} +0000] "GET /{a} HTTP/1.1" {code} {size} "{b}" {rest}')
        for i, (a, b, code, size, rest) in enumerate(parts)
    ]
    df = spark.createDataFrame(lines, "line_id bigint, value string")
    got = sorted(tuple(r) for r in ops.parse_access_log(df).collect())
    text = F.col("value")
    slow = ops.filter_valid_log_lines(df).select(
        "line_id",
        *[
            (F.regexp_extract(text, ops.LOG_PATTERN, g).try_cast(k) if k != "string"
             else F.regexp_extract(text, ops.LOG_PATTERN, g)).alias(n)
            for n, g, k in ops.LOG_FIELDS
        ],
    )
    assert got == sorted(tuple(r) for r in slow.collect())


def test_daily_job_writes_five_tables_once(spark, lines, scratch_dir):
    database = fresh_table_name("daily")
    spark.sql(f"CREATE DATABASE {database}")

    def write(name, df):
        write_table(df, f"{database}.{name}")

    def exists(name):
        return spark.catalog.tableExists(f"{database}.{name}")

    job = ops.daily_log_reports(lines, "2024-01-02", write, exists, f"{scratch_dir}/summary")
    out = {r["report_table"]: r["rows_written"] for r in job.collect()}
    assert out == {"t_contentSizeInfo": 1, "t_uv_pv": 1, "t_responseCode": 2, "t_url": 2, "t_method": 2}
    assert spark.table(f"{database}.t_uv_pv").first()["uv"] == 1
    with pytest.raises(Exception):
        ops.daily_log_reports(lines, "2024-01-02", write, exists, f"{scratch_dir}/summary2")


def test_sessions_stitch_across_hours(spark):
    times = ["01/Jan/2024:10:50:00 +0000", "01/Jan/2024:11:10:00 +0000", "01/Jan/2024:11:39:59 +0000",
             "01/Jan/2024:12:10:00 +0000", "01/Jan/2024:12:10:00 +0000", "01/Jan/2024:08:00:00 -0500",
             "01/Jan/2024:14:00:00 +0000"]
    rows = [(i, "1.1.1.1", t) for i, t in enumerate(times)] + [(99, "2.2.2.2", times[0])]
    log = spark.createDataFrame(rows, "line_id bigint, ipAddress string, serverTime string")
    got = sorted(tuple(r) for r in ops.visitor_sessions(log).collect())
    assert got == [
        ("1.1.1.1", "2024-01-01 10:50:00", "2024-01-01 11:39:59", 3, 2999),
        ("1.1.1.1", "2024-01-01 12:10:00", "2024-01-01 12:10:00", 2, 0),
        ("1.1.1.1", "2024-01-01 13:00:00", "2024-01-01 13:00:00", 1, 0),
        ("1.1.1.1", "2024-01-01 14:00:00", "2024-01-01 14:00:00", 1, 0),
        ("2.2.2.2", "2024-01-01 10:50:00", "2024-01-01 10:50:00", 1, 0),
    ]


def test_time_reports_ignore_session_time_zone(spark):
    # made-up lines around the 2026 US daylight-saving change
    times = ["08/Mar/2026:06:59:00 +0000", "08/Mar/2026:07:20:00 +0000", "08/Mar/2026:02:40:00 -0500",
             "08/Mar/2026:09:30:00 +0100", "07/Mar/2026:23:50:00 -0800"]
    rows = [(i, "9.9.9.9", t, "/logs/e/access-2026-03-08-07.log") for i, t in enumerate(times)]
    log = spark.createDataFrame(rows, "line_id bigint, ipAddress string, serverTime string, file_name string")

    def run():
        return (
            sorted(tuple(r) for r in ops.hourly_traffic(log).collect()),
            sorted(tuple(r) for r in ops.visitor_sessions(log).collect()),
            sorted(tuple(r) for r in ops.late_log_lines(log).collect()),
        )

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = run()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        in_new_york = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert in_utc == in_new_york
    assert in_utc[0] == [("2026-03-08 06:00", 1, 1), ("2026-03-08 07:00", 3, 1), ("2026-03-08 08:00", 1, 1)]
    assert in_utc[2] == [("/logs/e/access-2026-03-08-07.log", 5, 1, 0)]
