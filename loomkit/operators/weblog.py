"""Web access-log operators: validation, parsing and traffic reports.

Lines follow the combined log format. Validation and parsing are native regex
expressions, one per selected field, so Catalyst prunes the fields a report
does not need and everything stays in whole-stage code generation.

Two families of metrics are kept apart on purpose:

* raw metrics (page views, unique visitors, top referrers, field extraction)
  read every line as it is, split on single spaces;
* reports read only lines that fit the log grammar, through
  :func:`parse_access_log`.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomkit.functions.dates import report_date
from loomkit.functions.text import first_field, split_fields

# Access-log grammar, matched from the start of the line: client, ident, user,
# bracketed time, quoted request of three tokens, status, size, referrer and
# the rest of the line (the agent).
LOG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" '
    r"(\d{3}) (\d+) (\S+) (.*)"
)

# Parsed fields in grammar order, with the regex group that holds each one.
LOG_FIELDS = [
    ("ipAddress", 1, "string"),
    ("clientId", 2, "string"),
    ("userId", 3, "string"),
    ("serverTime", 4, "string"),
    ("method", 5, "string"),
    ("endpoint", 6, "string"),
    ("protocol", 7, "string"),
    ("responseCode", 8, "int"),
    ("contentSize", 9, "bigint"),
    ("url", 10, "string"),
    ("clientBrowser", 11, "string"),
]

PLACEHOLDER = '"-"'


def is_valid_log_line(value: Column | str) -> Column:
    """True when the line fits the access-log grammar; NULL lines are not valid."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(value.rlike(LOG_PATTERN), F.lit(False))


def filter_valid_log_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines that fit the grammar, unchanged."""
    return lines.filter(is_valid_log_line(value))


def rejected_log_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines that do not fit the grammar (blank and NULL lines included)."""
    return lines.filter(~is_valid_log_line(value))


# Joins the eleven fields of a parsed line into one string; a line holding
# this character itself is parsed field by field instead.
_FIELD_SEP = "\u0000"
# The whole line: the grammar, then anything after a line terminator.
_WHOLE_LINE = LOG_PATTERN + "(?s:.*)"
_FIELDS_AS_TEXT = _FIELD_SEP.join(f"${group}" for _, group, _ in LOG_FIELDS)


def _line_fields(value: str) -> Column:
    """The eleven fields of a valid line as an array of text."""
    text = F.col(value)
    one_pass = F.split(F.regexp_replace(text, _WHOLE_LINE, _FIELDS_AS_TEXT), _FIELD_SEP, -1)
    field_by_field = F.array(*[F.regexp_extract(text, LOG_PATTERN, g) for _, g, _ in LOG_FIELDS])
    return F.when(text.contains(_FIELD_SEP), field_by_field).otherwise(one_pass)


def _typed_fields(fields: str) -> list[Column]:
    """The columns of :data:`LOG_FIELDS` out of the array column ``fields``."""
    texts = [(F.get(F.col(fields), i), name, kind) for i, (name, _, kind) in enumerate(LOG_FIELDS)]
    return [(text if kind == "string" else text.try_cast(kind)).alias(name) for text, name, kind in texts]


def parse_access_log(
    lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("line_id",)
) -> DataFrame:
    """One typed row per valid line: ``keep`` columns, then the eleven fields.

    ``contentSize`` is NULL when its digits do not fit 64 bits; the line stays
    valid. Values are verbatim: ``url`` (the referrer) and ``clientBrowser``
    keep their quote marks, ``serverTime`` loses its brackets.

    The fields come out of one regex pass: the line is rewritten to its
    groups joined by a separator and split once (Catalyst evaluates the
    shared split once per row), instead of one regex evaluation per field.
    """
    kept = [c for c in keep if c in lines.columns]
    # the array is its own projection, so it is computed once per line
    valid = filter_valid_log_lines(lines, value).select(*kept, _line_fields(value).alias("_fields"))
    return valid.select(*kept, *_typed_fields("_fields"))


# ---------------------------------------------------------------- raw metrics


def page_views(lines: DataFrame) -> DataFrame:
    """One row ``pv``: every line counts, malformed and blank ones included."""
    return lines.agg(F.count(F.lit(1)).alias("pv"))


def unique_visitors(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row ``uv``: distinct first space-separated fields of raw lines."""
    return lines.agg(F.count_distinct(first_field(value, " ")).alias("uv"))


def extract_field(
    lines: DataFrame, index: int = 0, value: str = "value", key: str = "line_id"
) -> DataFrame:
    """``key`` and ``field``: field ``index`` of lines that have it.

    The field is taken by exploding a slice of at most one element, so lines
    too short to have it produce no row without a filter (a filter on the
    split would be pushed below it and split every line twice).
    """
    fields = split_fields(value, " ")
    return lines.select(F.col(key), F.explode(F.slice(fields, index + 1, 1)).alias("field"))


def drop_placeholder(df: DataFrame, col: str, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Rows whose ``col`` is not exactly the placeholder (NULLs kept)."""
    return df.filter(~F.col(col).eqNullSafe(F.lit(placeholder)))


def top_referrers(lines: DataFrame, n: int = 5, value: str = "value") -> DataFrame:
    """The ``n`` most frequent raw field-10 values, placeholder left out.

    Lines are not validated, so doubled spaces shift fields. Ties break by
    referrer ascending.
    """
    refs = drop_placeholder(
        extract_field(lines.select(F.lit(0).alias("line_id"), value), 10, value),
        "field",
    )
    return (
        refs.groupBy(F.col("field").alias("referrer"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("referrer"))
        .limit(n)
    )


# ------------------------------------------------------------- parsed reports


def content_size_report(log: DataFrame, as_of=None) -> DataFrame:
    """One row: report date and mean, largest and smallest ``contentSize``."""
    return log.agg(
        report_date(as_of).alias("time"),
        F.avg("contentSize").cast("double").alias("avg_contentSize"),
        F.max("contentSize").alias("max_contentSize"),
        F.min("contentSize").alias("min_contentSize"),
    )


def traffic_report(log: DataFrame, as_of=None) -> DataFrame:
    """One row: report date, page views and exact distinct client addresses."""
    return log.agg(
        report_date(as_of).alias("time"),
        F.count(F.lit(1)).alias("pv"),
        F.count_distinct("ipAddress").alias("uv"),
    )


def status_report(log: DataFrame, as_of=None) -> DataFrame:
    """Requests per response code."""
    return log.groupBy(F.col("responseCode").alias("code")).agg(
        F.count(F.lit(1)).alias("count")
    ).select(report_date(as_of).alias("time"), "code", "count")


def method_report(log: DataFrame, as_of=None) -> DataFrame:
    """Requests per HTTP method, compared exactly."""
    return log.groupBy("method").agg(F.count(F.lit(1)).alias("count")).select(
        report_date(as_of).alias("time"), "method", "count"
    )


def top_url_report(log: DataFrame, as_of=None, n: int = 5) -> DataFrame:
    """The ``n`` most frequent referrer values, placeholder included."""
    return (
        log.groupBy("url")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("url"))
        .limit(n)
        .select("url", "count", report_date(as_of).alias("time"))
    )


def distinct_values(df: DataFrame, *cols: str) -> DataFrame:
    """Each distinct combination of ``cols`` once."""
    return df.select(*cols).distinct()


def approx_unique_visitors(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``ipAddress`` values.

    The sketch ignores repeats, so duplicated lines and a dominant crawler do
    not bias it; ``rsd`` is the relative standard deviation.
    """
    return log.agg(
        F.approx_count_distinct("ipAddress", rsd).cast("double").alias("uv_estimate")
    )


def approx_visitors_by_status(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``ipAddress`` values per response code."""
    return log.groupBy(F.col("responseCode").alias("code")).agg(
        F.approx_count_distinct("ipAddress", rsd).cast("double").alias("uv_estimate")
    )


# ------------------------------------------------------------- the daily job

REPORT_TABLES = ("t_contentSizeInfo", "t_uv_pv", "t_responseCode", "t_url", "t_method")


def daily_summary(log: DataFrame) -> DataFrame:
    """One pass over the parsed log feeding all five daily reports.

    Grouping sets ``(responseCode, method, url)`` and ``(ipAddress)`` give, in
    one scan and one shuffle, the per-combination counts and size statistics
    plus one row per distinct client address. Map-side partial aggregation
    collapses repeats (a crawler address included) before the shuffle, and the
    result is far smaller than the log, so it is the part worth keeping.
    """
    return (
        log.groupingSets(
            [["responseCode", "method", "url"], ["ipAddress"]],
            "responseCode",
            "method",
            "url",
            "ipAddress",
        )
        .agg(
            F.grouping_id().alias("gid"),
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("contentSize").cast("double")).alias("size_sum"),
            F.count("contentSize").alias("size_n"),
            F.max("contentSize").alias("size_max"),
            F.min("contentSize").alias("size_min"),
        )
    )


def daily_reports_from_summary(summary: DataFrame, as_of=None, n_urls: int = 5) -> dict:
    """The five report DataFrames, keyed by table name, from :func:`daily_summary`."""
    time = report_date(as_of).alias("time")
    combos = summary.filter(F.col("ipAddress").isNull() & (F.col("gid") == 1))
    visitors = summary.filter(F.col("gid") == 14)
    content = combos.agg(
        time,
        (F.sum("size_sum") / F.sum("size_n")).cast("double").alias("avg_contentSize"),
        F.max("size_max").alias("max_contentSize"),
        F.min("size_min").alias("min_contentSize"),
    )
    pv = combos.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("pv"))
    uv = visitors.agg(F.count(F.lit(1)).alias("uv"))
    uv_pv = pv.crossJoin(uv).select(time, "pv", "uv")
    status = (
        combos.groupBy(F.col("responseCode").alias("code"))
        .agg(F.sum("n").cast("bigint").alias("count"))
        .select(time, "code", "count")
    )
    urls = (
        combos.groupBy("url")
        .agg(F.sum("n").cast("bigint").alias("count"))
        .orderBy(F.desc("count"), F.asc("url"))
        .limit(n_urls)
        .select("url", "count", time)
    )
    methods = (
        combos.groupBy("method")
        .agg(F.sum("n").cast("bigint").alias("count"))
        .select(time, "method", "count")
    )
    return dict(zip(REPORT_TABLES, (content, uv_pv, status, urls, methods)))


def report_sizes(summary: DataFrame, n_urls: int = 5) -> DataFrame:
    """Rows of each daily report, from the summary in one small aggregate:
    one, one, distinct codes, at most ``n_urls`` referrers, distinct methods."""
    combos = summary.filter(F.col("gid") == 1)
    sizes = combos.agg(
        F.count_distinct("responseCode").alias("codes"),
        F.count_distinct("url").alias("urls"),
        F.count_distinct("method").alias("methods"),
    )
    counts = (
        F.lit(1),
        F.lit(1),
        F.col("codes"),
        F.least(F.col("urls"), F.lit(n_urls)),
        F.col("methods"),
    )
    rows = [
        F.struct(F.lit(name).alias("report_table"), n.cast("bigint").alias("rows_written"))
        for name, n in zip(REPORT_TABLES, counts)
    ]
    return sizes.select(F.inline(F.array(*rows)))


def daily_log_reports(
    lines: DataFrame, as_of, write, exists, summary_path: str, value: str = "value"
) -> DataFrame:
    """Whole daily job: validate and parse once, then write the five reports.

    ``write(name, df)`` stores one report. If ``exists(name)`` holds for any of
    the five, the job fails before it writes one. The log is scanned once, into :func:`daily_summary`, which is
    written to ``summary_path`` (a new folder every executor can reach: it
    cuts the lineage and lets adaptive execution size it); the five small
    reports are written concurrently from it. Returns
    ``report_table, time, rows_written`` per written table.
    """
    spark = lines.sparkSession
    taken = [name for name in REPORT_TABLES if exists(name)]
    if taken:
        raise ValueError(f"report tables exist already: {', '.join(taken)}")
    log = parse_access_log(lines, value, keep=())
    daily_summary(log).write.mode("errorifexists").parquet(summary_path)
    summary = spark.read.parquet(summary_path)
    reports = daily_reports_from_summary(summary, as_of)
    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        for done in [pool.submit(write, name, df) for name, df in reports.items()]:
            done.result()
    sizes = report_sizes(summary).select("report_table", report_date(as_of).alias("time"), "rows_written")
    rows = sizes.collect()
    return spark.createDataFrame(rows, "report_table string, time date, rows_written bigint")


# ------------------------------------------------------- time and referrers

# Referrer host: the authority of a quoted absolute URL, up to port or path.
REFERRER_HOST_PATTERN = r'^"[A-Za-z][A-Za-z0-9+.\-]*://([^/:?#"]*)'


def request_instant(server_time: Column | str) -> Column:
    """The instant of ``dd/MMM/yyyy:HH:mm:ss +zone`` (its own offset applied);
    NULL when the text is not such a time. Differences between instants are
    exact whatever the session time zone. The input is referenced once:
    filters that Catalyst pushes down copy the expression, and with it
    whatever produced the input."""
    t = F.col(server_time) if isinstance(server_time, str) else server_time
    return F.try_to_timestamp(t, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


def request_day(server_time: Column | str) -> Column:
    """The UTC date of a request time (see :func:`request_instant`)."""
    days = F.floor(F.unix_seconds(request_instant(server_time)) / 86400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def with_request_day(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every line with its fields and the ``day`` of its request.

    Both are NULL for a line that does not fit the grammar, ``day`` also for one
    whose time does not exist. So ``day`` tells usable lines from the others.
    """
    fields = F.when(is_valid_log_line(value), _line_fields(value))
    parsed = lines.withColumn("_fields", fields).select(*lines.columns, *_typed_fields("_fields"))
    return parsed.withColumn("day", request_day("serverTime"))


def utc_text(instant: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an instant on the UTC clock, built from its
    epoch seconds, so no session time zone takes part."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(instant), epoch).cast("string")


def request_time_utc(server_time: Column | str) -> Column:
    """UTC wall-clock text of a request time (see :func:`request_instant`)."""
    return utc_text(request_instant(server_time))


def hourly_traffic(log: DataFrame) -> DataFrame:
    """Page views and exact unique visitors per UTC hour of the request time
    (``hour`` as ``yyyy-MM-dd HH:00``; NULL for unreadable times)."""
    hour = F.concat(F.substring(request_time_utc("serverTime"), 1, 13), F.lit(":00"))
    return log.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("ipAddress").alias("uv")
    )


def file_hour_start(file_name: Column | str) -> Column:
    """Instant the hour of a log file starts, from ``...-yyyy-MM-dd-HH.log`` (UTC)."""
    f = F.col(file_name) if isinstance(file_name, str) else file_name
    stamp = F.regexp_extract(f, r"(\d{4}-\d{2}-\d{2}-\d{2})\.log$", 1)
    return F.try_to_timestamp(F.concat(F.nullif(stamp, F.lit("")), F.lit(" +0000")), F.lit("yyyy-MM-dd-HH Z"))


def late_log_lines(log: DataFrame) -> DataFrame:
    """Per log file: valid lines with a readable time, how many carry a time
    before the file's hour, and the largest lag in whole hours."""
    timed = log.select(
        "file_name", request_instant("serverTime").alias("_t"), file_hour_start("file_name").alias("_start")
    )
    readable = F.col("_t").isNotNull() & F.col("_start").isNotNull()
    late = readable & (F.col("_t") < F.col("_start"))
    lag_hours = F.floor((F.unix_seconds(F.col("_start")) - F.unix_seconds(F.col("_t"))) / 3600)
    return (
        timed.groupBy("file_name")
        .agg(
            F.count(F.when(readable, 1)).alias("lines"),
            F.count(F.when(late, 1)).alias("late_lines"),
            F.max(F.when(late, lag_hours)).cast("bigint").alias("max_lag_hours"),
        )
        .filter(F.col("lines") > 0)
    )


def referrer_hosts(log: DataFrame) -> DataFrame:
    """Requests per referrer host; the placeholder and non-URL referrers
    count under a NULL host."""
    host = F.nullif(F.regexp_extract("url", REFERRER_HOST_PATTERN, 1), F.lit(""))
    return log.groupBy(host.alias("host")).agg(F.count(F.lit(1)).alias("requests"))


def sessions(log: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """One row per session of a client address: ``start`` and ``end`` in epoch
    seconds, ``pages``, ``entry`` (the second and referrer of the first
    request, ties by referrer text) and ``posted`` (1 if any request was a POST).

    A session ends where more than ``gap_seconds`` pass between consecutive
    requests. Requests of one address and second are combined before any
    window, so even a crawler has at most 3,600 rows an hour. Sessions are cut
    inside (address, hour) groups first; the pieces, a handful per hour, are
    then stitched across hour boundaries. Rows without a readable time are
    dropped after an aggregation, where the filter cannot be pushed back into
    the parsing.
    """
    requests = log.select(
        "ipAddress",
        F.unix_seconds(request_instant("serverTime")).alias("ts"),
        F.struct("url").alias("_url"),
        (F.col("method") == "POST").cast("int").alias("_post"),
    )
    seconds = (
        requests.groupBy("ipAddress", "ts")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_url").alias("_url"), F.max("_post").alias("_post"))
        .withColumn("_hour", F.floor(F.col("ts") / 3600))
    )
    in_hour = Window.partitionBy("ipAddress", "_hour").orderBy("ts")
    previous = F.lag("ts").over(in_hour)
    opens = F.when(previous.isNull() | (F.col("ts") - previous > gap_seconds), 1).otherwise(0)
    pieces = (
        seconds.withColumn("_new", opens)
        .withColumn("_piece", F.sum("_new").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("ipAddress", "_hour", "_piece")
        .agg(
            F.min("ts").alias("start"),
            F.max("ts").alias("end"),
            F.sum("_n").alias("pages"),
            F.min(F.struct("ts", "_url.url")).alias("entry"),
            F.max("_post").alias("posted"),
        )
        .filter(F.col("start").isNotNull())
    )
    across = Window.partitionBy("ipAddress").orderBy("start")
    previous_end = F.lag("end").over(across)
    opens = F.when(previous_end.isNull() | (F.col("start") - previous_end > gap_seconds), 1).otherwise(0)
    return (
        pieces.withColumn("_new", opens)
        .withColumn("_session", F.sum("_new").over(across.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("ipAddress", "_session")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("pages").alias("pages"),
            F.min("entry").alias("entry"),
            F.max("posted").alias("posted"),
        )
        .drop("_session")
    )


def referrer_conversion(log: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per entry referrer host (of a session's first request, ties by
    referrer text; NULL for the placeholder and non-URLs): sessions, how many
    go on to a POST request, and that share."""
    host = F.nullif(F.regexp_extract(F.col("entry.url"), REFERRER_HOST_PATTERN, 1), F.lit(""))
    return sessions(log, gap_seconds).groupBy(host.alias("host")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("posted").cast("bigint").alias("converted"),
        (F.sum("posted") / F.count(F.lit(1))).cast("double").alias("share"),
    )


def top_endpoints_by_status(log: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most requested paths per response class (``2xx``, ``4xx``...),
    ties by path ascending.

    Counts are combined map-side; the ``row_number() <= n`` filter lets Spark
    keep only the first ``n`` rows per class in each partition before the
    window's shuffle.
    """
    status_class = F.concat((F.col("responseCode") / 100).cast("int").cast("string"), F.lit("xx"))
    counts = log.groupBy(status_class.alias("status_class"), "endpoint").agg(F.count(F.lit(1)).alias("count"))
    rank = F.row_number().over(Window.partitionBy("status_class").orderBy(F.desc("count"), F.asc("endpoint")))
    return counts.withColumn("rank", rank).filter(F.col("rank") <= n).select(
        "status_class", F.col("rank").cast("int"), "endpoint", "count"
    )


def visitor_sessions(log: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per client address (see :func:`sessions`), with times on the UTC clock."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    # referrers and methods play no part here, so the log need not have them
    none = F.lit(None).cast("string")
    visits = log.select("ipAddress", "serverTime", none.alias("url"), none.alias("method"))
    return sessions(visits, gap_seconds).select(
        "ipAddress",
        F.timestamp_add("SECOND", F.col("start"), epoch).cast("string").alias("session_start"),
        F.timestamp_add("SECOND", F.col("end"), epoch).cast("string").alias("session_end"),
        F.col("pages").cast("bigint"),
        (F.col("end") - F.col("start")).cast("bigint").alias("duration_s"),
    )
