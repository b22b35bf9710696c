"""Every query with a SQL statement of its result, compared with DuckDB over the same tables."""

import datetime
import math
from collections import Counter

import pytest

from clickshare.plans import catalog
from clickshare.plans import reference_sql as r

from tests.conftest import duck

TABLES = ["click_log", "wide_log", "app_clicks", "count_lines", "total_lines", "report_lines", "events",
          "documents", "lineitem", "orders", "conversations"]

PAIRS = {
    "tokenize_log": r.LOG_TOKENS,
    "select_log_fields": r.LOG_APP_AND_MODEL,
    "parse_click_log": r.NARROW_TYPED,
    "quarantine_bad_lines": r.LOG_LINES_WITHOUT_MODEL,
    "filter_digit_values": r.LOG_DIGIT_TOKENS,
    "filter_marked_lines": r.LOG_LINES_WITH_SEMICOLON,
    "share_long_table": r.DEVICE_MODEL_SHARES,
    "format_share_text": r.DEVICE_MODEL_SHARE_TEXT,
    "collect_share_map": r.DEVICE_MODEL_SHARE_MAP,
    "direct_share_report": r.DEVICE_MODEL_REPORT,
    "os_version_share_report": r.OS_VERSION_REPORT,
    "events_type_share_report": r.EVENT_TYPE_REPORT,
    "read_stored_counts": r.STORED_COUNTS,
    "read_stored_totals": r.STORED_TOTALS,
    "stored_counts_conflicts": r.STORED_COUNT_CONFLICTS,
    "counts_totals_consistency": r.COUNTS_TOTALS_CONSISTENCY,
    "staged_share_report": r.STAGED_REPORT,
    "staged_share_long": r.STAGED_LONG,
    "log_counts_join_long": r.LOG_COUNTS_LONG,
    "log_and_counts_share_report": r.LOG_AND_COUNTS_REPORT,
    "union_log_and_counts": r.LOG_AND_COUNTS_UNION,
    "sum_digit_values": r.DIGIT_PAYLOAD_SUMS,
    "attribute_click_counts_job": r.DEVICE_MODEL_COUNTS,
    "app_click_totals_job": r.APP_TOTALS,
    "counts_tsv_roundtrip": r.DEVICE_MODEL_COUNTS,
    "report_roundtrip": r.DEVICE_MODEL_REPORT_LINES,
    "overwrite_rerun": r.WIDE_MODEL_REPORT_LINES,
    "staged_share_report_from_log": r.DEVICE_MODEL_REPORT,
    "merge_counts_upsert": r.MERGED_COUNTS,
    "merge_totals_upsert": r.MERGED_TOTALS,
    "incremental_share_report": r.INCREMENTAL_REPORT,
    "top_attributes_per_app": r.TOP_MODELS,
    "high_cardinality_device_share": r.DEVICE_SHARES,
    "multi_attribute_shares": r.MULTI_POSITION_SHARES,
    "distinct_devices_per_app": r.DISTINCT_DEVICES,
    "sort_totals_by_app": r.SORTED_TOTALS,
    "parse_wide_log": r.WIDE_TYPED,
    "wide_log_share_report": r.WIDE_MODEL_REPORT,
    "daily_os_share_wide": r.WIDE_DAILY_OS_SHARES,
    "late_rows_by_log_date": r.WIDE_LATE_LINES,
    "wide_log_token_profile": r.WIDE_TOKEN_PROFILE,
    "dedup_clicks_by_id": r.FIRST_DELIVERIES,
    "table_share_report": r.TABLE_MODEL_REPORT,
    "deduplicated_table_share_report": r.FIRST_DELIVERY_MODEL_REPORT,
    "hourly_app_clicks": r.HOURLY_CLICKS,
    "events_daily_type_share": r.DAILY_EVENT_TYPE_SHARES,
    "documents_lang_share_by_source": r.SOURCE_LANGUAGE_SHARES,
    "lineitem_part_share_by_flag": r.FLAG_PART_SHARES,
    "orders_priority_share_by_customer": r.CUSTOMER_PRIORITY_REPORT,
    "conversation_role_share": r.CONVERSATION_ROLE_SHARES,
    "streaming_attribute_counts": r.DEVICE_MODEL_COUNTS,
    "streaming_share_report": r.DEVICE_MODEL_REPORT,
    "streaming_dedup_clicks": r.FIRST_DELIVERIES,
    "streaming_events_type_counts": r.EVENT_TYPE_COUNTS,
}

# queries cheap enough to run on every folder; the rest run on sf0.01 and the odd tables
CORE = ["direct_share_report", "staged_share_report", "log_and_counts_share_report", "share_long_table",
        "dedup_clicks_by_id", "sort_totals_by_app", "read_stored_totals"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v if math.isinf(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _bag(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def _check(spark, folder, names):
    con = duck(folder, TABLES)
    con.execute("SET TimeZone = 'UTC'")
    bad = []
    for name in names:
        got = _bag(getattr(catalog, name)(spark, folder).collect())
        want = _bag(con.execute(PAIRS[name]).fetchall())
        if got != want:
            bad.append((name, list((got - want).items())[:1], list((want - got).items())[:1]))
    assert not bad, bad


def test_all_queries_match_sql_on_sf001(spark, tables):
    _check(spark, tables, list(PAIRS))


def test_all_queries_match_sql_on_odd_rows(spark, data_root):
    _check(spark, f"{data_root}/odd", list(PAIRS))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_core_queries_match_sql_at_other_scales(spark, data_root, scale):
    _check(spark, f"{data_root}/{scale}", CORE)
