"""Each job against its plain-SQL statement, on regular and odd tables."""

from __future__ import annotations

import pytest

from loomkit.plans import exports, messages, people, records, regions, visits, weblog, words
from tests.compare import assert_same_rows

CASES = [
    (weblog.parse_access_log, weblog.PARSED_LOG_SQL),
    (weblog.filter_valid_log_lines, weblog.VALID_LOG_LINES_SQL),
    (weblog.rejected_log_lines, weblog.REJECTED_LOG_LINES_SQL),
    (weblog.content_size_report, weblog.CONTENT_SIZE_REPORT_SQL),
    (weblog.traffic_report, weblog.TRAFFIC_REPORT_SQL),
    (weblog.status_report, weblog.STATUS_REPORT_SQL),
    (weblog.method_report, weblog.METHOD_REPORT_SQL),
    (weblog.top_url_report, weblog.TOP_URL_REPORT_SQL),
    (weblog.page_views, weblog.PAGE_VIEWS_SQL),
    (weblog.unique_visitors, weblog.UNIQUE_VISITORS_SQL),
    (weblog.top_referrers, weblog.TOP_REFERRERS_SQL),
    (weblog.extract_field, weblog.FIRST_FIELD_SQL),
    (weblog.drop_placeholder, weblog.REFERRER_FIELD_WITHOUT_PLACEHOLDER_SQL),
    (weblog.distinct_values, weblog.DISTINCT_CLIENTS_SQL),
    (weblog.traffic_by_country, weblog.TRAFFIC_BY_COUNTRY_SQL),
    (weblog.hourly_traffic, weblog.HOURLY_TRAFFIC_SQL),
    (weblog.late_log_lines, weblog.LATE_LOG_LINES_SQL),
    (weblog.referrer_hosts, weblog.REFERRER_HOSTS_SQL),
    (records.video_category_views, records.VIDEO_CATEGORY_VIEWS_SQL),
    (regions.late_logins, regions.LATE_LOGINS_SQL),
    (weblog.top_endpoints_by_status, weblog.TOP_ENDPOINTS_BY_STATUS_SQL),
    (weblog.visitor_sessions, weblog.VISITOR_SESSIONS_SQL),
    (weblog.referrer_conversion, weblog.REFERRER_CONVERSION_SQL),
    (weblog.daily_log_reports, weblog.DAILY_REPORT_SIZES_SQL),
    (regions.account_countries, regions.ACCOUNT_COUNTRIES_SQL),
    (regions.flatten_ip_ranges, regions.FLAT_IP_RANGES_SQL),
    (records.video_category_links, records.VIDEO_CATEGORY_LINKS_SQL),
    (visits.visitor_retention, visits.VISITOR_RETENTION_SQL),
    (visits.endpoint_paths, visits.ENDPOINT_PATHS_SQL),
    (people.scan_delimited, people.PERSON_ROWS_SQL),
    (people.scan_json, people.SCORE_ROWS_SQL),
    (people.project, people.PROJECT_SQL),
    (people.derive_column, people.DERIVE_COLUMN_SQL),
    (people.filter_rows, people.OLDER_THAN_30_SQL),
    (people.count_where, people.COUNT_OLDER_THAN_30_SQL),
    (people.count_by, people.COUNT_BY_AGE_SQL),
    (people.sort_rows, people.SORTED_PEOPLE_SQL),
    (people.first_rows, people.FIRST_10_PEOPLE_SQL),
    (people.union_all, people.NAME_VALUE_PAIRS_SQL),
    (people.group_values, people.GROUPED_VALUES_SQL),
    (people.cogroup_values, people.COGROUPED_AGES_AND_SCORES_SQL),
    (people.upper_or_null, people.UPPER_IDS_OR_NULL_SQL),
    (people.concat_swapped, people.NAME_THEN_ID_SQL),
    (regions.ipv4_to_long, regions.LOGIN_IP_NUMBERS_SQL),
    (regions.enrich_login_regions, regions.LOGIN_REGION_MATCHES_SQL),
    (regions.lookup_ip_country, regions.LOGIN_COUNTRY_SQL),
    (regions.login_counts_by_region, regions.LOGIN_COUNTS_BY_REGION_SQL),
    (regions.unmatched_logins, regions.UNMATCHED_LOGINS_SQL),
    (records.filter_complete_records, records.COMPLETE_VIDEO_RECORDS_SQL),
    (records.normalize_video_records, records.NORMALIZED_VIDEO_RECORDS_SQL),
    (records.clean_video_job, records.NORMALIZED_VIDEO_LINES_SQL),
    (records.user_lines_to_cells, records.USER_CELLS_SQL),
    (words.tokenize, words.WORD_TOKENS_SQL),
    (words.sum_by_key, words.TOKEN_COUNTS_SQL),
    (words.routed_word_count, words.ROUTED_TOKEN_COUNTS_SQL),
    (words.left_join_lookup, words.BLOCKLIST_MARKED_TOKENS_SQL),
    (words.exclude_keys, words.UNBLOCKED_TOKENS_SQL),
    (exports.write_text, exports.ALL_LOG_LINES_SQL),
    (exports.write_json, people.SCORE_ROWS_SQL),
    (exports.write_parquet, weblog.PARSED_LOG_SQL),
    (exports.write_table, exports.HIGH_SCORES_SQL),
    (exports.score_filter_export, exports.HIGH_SCORES_SQL),
    (exports.write_partitioned, exports.HIGH_SCORE_ROWS_PER_CLASS_SQL),
    (messages.resume_from_offsets, messages.RESUMED_RECORDS_SQL),
]

ORDERED = {people.sort_rows, people.first_rows}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__module__.split(".")[-1] + "." + c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    df = job(spark, tables_dir)
    if job is people.sort_rows:
        df = df.orderBy("pos")
    assert_same_rows(df, tables_dir, sql, ordered=job in ORDERED)
