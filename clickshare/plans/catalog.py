"""Named queries over a folder of tables.

Each function takes a SparkSession and a folder holding the tables as
``<name>.parquet`` and returns a lazy DataFrame.  The narrow click log is read
with the default key index 0 and attribute index 3 (device model) unless the
query says otherwise.  Queries that store intermediate text write it under a
fresh folder below ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickshare.functions.jsonfields import field_text, nested_field_text
from clickshare.functions.times import calendar_date, hour_of
from clickshare.operators import approx, changes
from clickshare.operators import logs as log_ops
from clickshare.operators.clusters import share_profile_clusters
from clickshare.operators import reports as report_ops
from clickshare.operators.ordering import with_global_position
from clickshare.operators.shares import collect_share_map as fold_share_map
from clickshare.operators.shares import (
    join_counts_totals,
    share_report,
    share_table,
    top_attributes,
)
from clickshare.operators.upsert import counts_vs_totals
from clickshare.plans import jobs, logshare, quality, widelog
from clickshare.session import new_work_dir
from clickshare.sources import clicks, narrow, reports, stored, wide
from clickshare.sources.text import read_lines, read_report, read_table, split_rows, write_lines, write_table, write_tsv
from clickshare.streaming import jobs as streams

KEY_INDEX = 0
MODEL_INDEX = 3
OS_VERSION_INDEX = 4


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "click_log")


def _stored_report(spark: SparkSession, purpose: str, run: Callable[[str, str], None]) -> DataFrame:
    """Let ``run(report path, quarantine path)`` write a report, and return it as stored."""
    out = new_work_dir(spark, purpose)
    run(f"{out}/report", f"{out}/quarantine")
    return read_report(spark, f"{out}/report")


def _keep_quarantine(rows: DataFrame, purpose: str) -> None:
    """Store the rows a query leaves out as a table of their own."""
    write_table(rows, f"{new_work_dir(rows.sparkSession, purpose)}/quarantine")


def _stored_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a query's rows as a table and return them as stored."""
    path = f"{new_work_dir(rows.sparkSession, purpose)}/table"
    write_table(rows, path)
    return rows.sparkSession.read.parquet(path)


# --- the log as tokens ------------------------------------------------------

def tokenize_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every click log line with its positional tokens and their count."""
    return log_ops.tokenize(_log(spark, folder)).select("value", "tokens", "n_tokens")


def select_log_fields(spark: SparkSession, folder: str) -> DataFrame:
    """App (token 0) and device model (token 3) of each line that has both."""
    return log_ops.select_fields(_log(spark, folder), KEY_INDEX, MODEL_INDEX, on_error="drop")


def parse_click_log(spark: SparkSession, folder: str) -> DataFrame:
    """The well-formed 7-token log lines as a typed table; the other lines go to quarantine."""
    lines = narrow.typed_click_log(_log(spark, folder))
    return split_rows(lines, F.col("line").isNull(), new_work_dir(spark, "narrow-typed"))[0].drop("line")


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines lacking token 3, with their token counts, from the table they are kept in."""
    return _stored_table(logshare.quarantined_lines(_log(spark, folder), KEY_INDEX, MODEL_INDEX), "short-lines")


def filter_digit_values(spark: SparkSession, folder: str) -> DataFrame:
    """All-ASCII-digit tokens of the log with their positions."""
    return log_ops.digit_tokens(_log(spark, folder))


def filter_marked_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines containing a literal semicolon."""
    return log_ops.lines_containing(_log(spark, folder), ";")


# --- shares from the log ------------------------------------------------------

def share_long_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per app and device model: clicks, app total and share."""
    return logshare.share_long(_log(spark, folder), KEY_INDEX, MODEL_INDEX)


def format_share_text(spark: SparkSession, folder: str) -> DataFrame:
    """The long share table with the report text of each share."""
    return logshare.share_text_rows(_log(spark, folder), KEY_INDEX, MODEL_INDEX)


def collect_share_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each app's device-model shares folded into one map of share texts."""
    return fold_share_map(format_share_text(spark, folder))


def direct_share_report(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON share document per app, by device model, from the log alone."""
    return _stored_report(spark, "direct-report", lambda report, bad: jobs.run_direct_report(
        _log(spark, folder), report, jobs.LogParams(KEY_INDEX, MODEL_INDEX), bad))


def os_version_share_report(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON share document per app, by OS version (dotted keys stay literal)."""
    return _stored_report(spark, "os-report", lambda report, bad: jobs.run_direct_report(
        _log(spark, folder), report, jobs.LogParams(KEY_INDEX, OS_VERSION_INDEX), bad))


# --- other tables as share reports -------------------------------------------

def events_type_share_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, the share of their events of each type, as JSON."""
    return share_report(read_table(spark, folder, "events"), "user_id", "event_type")


# --- stored counts and totals -----------------------------------------------

def _count_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "count_lines")


def _total_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "total_lines")


def read_stored_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid stored count lines as typed rows; the other lines go to quarantine, in the same pass."""
    lines = stored.parsed_count_lines(_count_lines(spark, folder))
    return split_rows(lines, F.col("valid"), new_work_dir(spark, "stored-counts"))[0].select("app_id", "attr", "clicks")


def read_stored_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Valid stored total lines as typed rows; the other lines go to quarantine, in the same pass."""
    lines = stored.parsed_total_lines(_total_lines(spark, folder))
    return split_rows(lines, F.col("valid"), new_work_dir(spark, "stored-totals"))[0].select("app_id", "total")


def _valid_counts(spark: SparkSession, folder: str) -> DataFrame:
    return stored.consistent_counts(stored.read_stored_counts(_count_lines(spark, folder)))


def _staged_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return stored.staged_inputs(_count_lines(spark, folder), _total_lines(spark, folder))


def stored_counts_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored (app, attribute) pairs with two or more different counts."""
    return stored.count_conflicts(stored.read_stored_counts(_count_lines(spark, folder)))


def counts_totals_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Per app, stored counts summed against the stored total."""
    return counts_vs_totals(*_staged_inputs(spark, folder))


def staged_share_report(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON report from stored counts and stored totals alone."""
    return _stored_report(spark, "staged-report", lambda report, bad: jobs.write_staged_report(
        _count_lines(spark, folder), _total_lines(spark, folder), report, bad))


def staged_share_long(spark: SparkSession, folder: str) -> DataFrame:
    """Stored counts joined full outer to stored totals, with shares."""
    return join_counts_totals(*_staged_inputs(spark, folder))


def log_counts_join_long(spark: SparkSession, folder: str) -> DataFrame:
    """Stored counts joined full outer to totals counted from the log, with shares."""
    return join_counts_totals(_valid_counts(spark, folder), logshare.app_totals(_log(spark, folder)))


def log_and_counts_share_report(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON report from stored counts and totals counted from the log."""
    return _stored_report(spark, "log-and-counts", lambda report, bad: jobs.run_log_and_counts_report(
        _log(spark, folder), _count_lines(spark, folder), report, bad))


def union_log_and_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Log clicks and stored counts as (app_id, payload) rows."""
    return log_ops.union_log_and_counts(_log(spark, folder), _count_lines(spark, folder))


def sum_digit_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per app, the all-digit payloads of the union summed as doubles."""
    return log_ops.sum_digit_payloads(union_log_and_counts(spark, folder))


# --- jobs that store text -------------------------------------------------------

def attribute_click_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the counts job into a fresh folder and return the stored counts read back."""
    out = new_work_dir(spark, "attribute-counts")
    jobs.run_attribute_counts(_log(spark, folder), f"{out}/counts", jobs.LogParams(KEY_INDEX, MODEL_INDEX),
                              quarantine_path=f"{out}/quarantine")
    return stored.read_stored_counts(read_lines(spark, f"{out}/counts"))


def app_click_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the totals job into a fresh folder and return the stored totals read back."""
    out = new_work_dir(spark, "app-totals")
    jobs.run_app_totals(_log(spark, folder), f"{out}/totals", quarantine_path=f"{out}/quarantine")
    return stored.read_stored_totals(read_lines(spark, f"{out}/totals"))


def counts_tsv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Counts written as TAB-separated text and read back."""
    out = new_work_dir(spark, "counts-roundtrip")
    write_tsv(logshare.attribute_counts(_log(spark, folder), KEY_INDEX, MODEL_INDEX), out,
              ["app_id", "attr", "clicks"])
    return stored.read_stored_counts(read_lines(spark, out))


def report_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The direct report written as JSON lines and read back."""
    out = new_work_dir(spark, "report-roundtrip")
    write_lines(logshare.direct_report(_log(spark, folder), KEY_INDEX, MODEL_INDEX), out, "json")
    return read_lines(spark, out).select(F.col("value").alias("json"))


def overwrite_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """A report folder written twice; only the second report remains."""
    out = new_work_dir(spark, "overwrite")
    write_lines(logshare.direct_report(_log(spark, folder), KEY_INDEX, MODEL_INDEX), out, "json")
    write_lines(logshare.direct_report(_wide(spark, folder), 1, 11), out, "json")
    return read_lines(spark, out).select(F.col("value").alias("json"))


def staged_share_report_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and totals stored from the log, then the report from the stored files."""
    work = new_work_dir(spark, "staged")
    return jobs.run_staged_report_from_log(spark, _log(spark, folder), work, f"{work}/report",
                                           jobs.LogParams(KEY_INDEX, MODEL_INDEX), f"{work}/quarantine")


def _merged_state(spark: SparkSession, folder: str) -> str:
    store = new_work_dir(spark, "merged")
    args = (spark, store, "click_log", _count_lines(spark, folder), _total_lines(spark, folder),
            _log(spark, folder), jobs.LogParams(KEY_INDEX, MODEL_INDEX))
    jobs.apply_batch(*args)
    # a rerun of the same batch finds it applied and adds nothing
    return jobs.apply_batch(*args)


def merge_counts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stored counts with a log batch merged in, applied at most once."""
    state = _merged_state(spark, folder)
    return stored.read_stored_counts(read_lines(spark, f"{state}/counts"))


def merge_totals_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stored totals with a log batch merged in, applied at most once."""
    state = _merged_state(spark, folder)
    return stored.read_stored_totals(read_lines(spark, f"{state}/totals"))


def incremental_share_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report refreshed from the merged counts and totals."""
    state = _merged_state(spark, folder)
    write_lines(jobs.staged_report(spark, f"{state}/counts", f"{state}/totals"), f"{state}/report", "json")
    return read_report(spark, f"{state}/report")


# --- more share tables over the log ------------------------------------------------

def top_attributes_per_app(spark: SparkSession, folder: str) -> DataFrame:
    """Each app's three most clicked device models."""
    top = top_attributes(share_long_table(spark, folder), 3)
    return top.select("app_id", F.col("rank").cast("int").alias("rank"), "attr", "clicks", "share")


def high_cardinality_device_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per app, each device's share of the app's clicks, as a long table."""
    return (logshare.share_long(_log(spark, folder), KEY_INDEX, 1)
            .select("app_id", F.col("attr").alias("device_id"), "clicks", "total", "share"))


def multi_attribute_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Share tables of attribute positions 1 to 6 from one pass over the log."""
    return logshare.multi_share_long(_log(spark, folder), KEY_INDEX, range(1, 7))


def distinct_devices_per_app(spark: SparkSession, folder: str) -> DataFrame:
    """Per app, exact distinct devices and clicks."""
    return logshare.distinct_per_key(_log(spark, folder), KEY_INDEX, 1)


def sort_totals_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """App totals in byte order of the app id, with each row's position."""
    totals = logshare.app_totals(_log(spark, folder))
    return with_global_position(totals.orderBy("app_id"), "pos")


# --- the wide log -------------------------------------------------------------

def _wide(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wide_log")


def parse_wide_log(spark: SparkSession, folder: str) -> DataFrame:
    """The well-formed wide log lines as a typed table; the other lines go to quarantine."""
    lines = wide.typed_wide_log(_wide(spark, folder))
    return split_rows(lines, F.col("line").isNull(), new_work_dir(spark, "wide-typed"))[0].drop("line")


def wide_log_share_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per app (token 1), the share of lines by device model (token 11), as JSON."""
    return _stored_report(spark, "wide-report", lambda report, bad: jobs.run_direct_report(
        _wide(spark, folder), report, jobs.LogParams(1, 11), bad))


def daily_os_share_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Per log date and app, the share of lines by OS name; lines without a date go to quarantine."""
    _keep_quarantine(widelog.daily_os_quarantine(_wide(spark, folder)), "daily-os")
    return widelog.daily_os_share(_wide(spark, folder))


def late_rows_by_log_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per log date, lines whose event time falls on an earlier day; undated lines go to quarantine."""
    _keep_quarantine(widelog.late_rows_quarantine(_wide(spark, folder)), "late-rows")
    return widelog.late_rows_by_date(_wide(spark, folder))


def wide_log_token_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per token count in the wide log."""
    return widelog.token_profile(_wide(spark, folder))


# --- the typed click table ----------------------------------------------------------

def _clicks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "app_clicks")


def dedup_clicks_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """One row per click id: its first delivery."""
    return clicks.first_deliveries(_clicks(spark, folder))


def table_share_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per app, device-model shares over every row of the typed click table, as JSON."""
    return _stored_report(spark, "table-report", lambda report, bad: jobs.run_table_report(
        _clicks(spark, folder), report, quarantine_path=bad))


def deduplicated_table_share_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per app, device-model shares over first deliveries only, as JSON."""
    return _stored_report(spark, "deduplicated-report", lambda report, bad: jobs.run_table_report(
        _clicks(spark, folder), report, quarantine_path=bad, dedup_key="click_id", dedup_order="received_ts"))


def hourly_app_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per app and event hour, each click counted once."""
    first = dedup_clicks_by_id(spark, folder).filter(F.col("app_id").isNotNull())
    return (first.groupBy("app_id", hour_of("click_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("clicks")))


def extract_json_field(spark: SparkSession, folder: str) -> DataFrame:
    """The literal top-level key ``sdk.ver`` of each click's extension, leniently."""
    return _clicks(spark, folder).select("click_id", field_text("ext", "sdk.ver").alias("value"))


def extract_nested_field(spark: SparkSession, folder: str) -> DataFrame:
    """The city under ``geo`` in each click's extension, leniently."""
    return _clicks(spark, folder).select("click_id", nested_field_text("ext", "geo", "city").alias("city"))


def click_ext_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each click's extension flattened into channel, test group, city, province and SDK version."""
    return clicks.ext_fields(_clicks(spark, folder).select("click_id", "received_ts", "ext")).select(
        "click_id", "received_ts", "ch", "ab", "city", "prov", "sdk_ver")


def extract_channel_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks whose extension gives exactly one string channel; the others go to quarantine."""
    read = clicks.strict_channel(_clicks(spark, folder).select("click_id", "ext"))
    return split_rows(read, F.col("ch").isNotNull(), new_work_dir(spark, "strict-channel"))[0].select("click_id", "ch")


def channel_share_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per app, the share of clicks by channel from the extension, as JSON."""
    channels = clicks.ext_fields(_clicks(spark, folder).select("click_id", "app_id", "ext")).select(
        "click_id", "app_id", "ext", "ch")
    usable = F.col("app_id").isNotNull() & F.col("ch").isNotNull()
    return share_report(split_rows(channels, usable, new_work_dir(spark, "channel-report"))[0], "app_id", "ch")


def events_props_k_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The value of key ``k`` in each event's JSON properties, as text."""
    return read_table(spark, folder, "events").select("event_id", field_text("props", "k").alias("k_text"))


# --- stored reports ------------------------------------------------------------------

def _parsed_reports(spark: SparkSession, folder: str) -> DataFrame:
    return reports.parse_reports(read_table(spark, folder, "report_lines"))


def flatten_report_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of the valid stored reports as (app_id, attr, share_text) rows; other lines go to quarantine."""
    good, _ = split_rows(_parsed_reports(spark, folder), F.col("reason").isNull(), new_work_dir(spark, "report-entries"))
    return report_ops.report_entries(good.select("app_id", "entries"))


def flatten_report_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid stored report's entries as one sorted text; other lines go to quarantine."""
    good, _ = split_rows(_parsed_reports(spark, folder), F.col("reason").isNull(), new_work_dir(spark, "report-text"))
    return report_ops.report_entry_text(good.select("app_id", "entries"))


def report_parse_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid stored report lines with the first problem found."""
    return reports.report_quarantine(_parsed_reports(spark, folder))


def report_share_sum_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each valid stored report's shares sum to one."""
    return report_ops.share_sum_check(reports.valid_reports(_parsed_reports(spark, folder)))


def report_vs_fresh_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Stored device-model shares against shares computed fresh from the log."""
    return report_ops.share_drift(reports.valid_reports(_parsed_reports(spark, folder)),
                                  share_long_table(spark, folder))


def report_app_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Each app classified as added, removed, changed, same or ambiguous against the fresh report."""
    return report_ops.app_diff(reports.valid_reports(_parsed_reports(spark, folder)),
                               format_share_text(spark, folder))


# --- share tables of the other tables ---------------------------------------------------

def events_daily_type_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar day, the share of events of each type."""
    events = read_table(spark, folder, "events").filter(F.col("ts").isNotNull() & F.col("event_type").isNotNull())
    days = events.select(calendar_date(events, "ts").alias("day"), "event_type")
    return share_table(days, "day", "event_type", clicks="events")


def documents_lang_share_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per document source, the share of documents in each language."""
    docs = read_table(spark, folder, "documents").filter(F.col("source").isNotNull() & F.col("lang").isNotNull())
    return share_table(docs.select("source", "lang"), "source", "lang", clicks="docs")


def lineitem_part_share_by_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Per return flag, each part's share of line items."""
    items = read_table(spark, folder, "lineitem").filter(
        F.col("l_returnflag").isNotNull() & F.col("l_partkey").isNotNull())
    return share_table(items.select("l_returnflag", "l_partkey"), "l_returnflag", "l_partkey", clicks="lines")


def orders_priority_share_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, the share of orders in each priority, as JSON."""
    return share_report(read_table(spark, folder, "orders"), "o_custkey", "o_orderpriority")


def conversation_role_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per conversation, the share of turns spoken by each role."""
    turns = read_table(spark, folder, "conversations").filter(F.col("role").isNotNull())
    return share_table(turns.select("conv_id", "role"), "conv_id", "role", clicks="turns")


# --- streaming -------------------------------------------------------------------------

def _arriving(folder: str, table: str) -> str:
    """A pattern for exactly one table, which may be a file or a folder of part files."""
    return f"{folder}/{table}.parque[t]"


def _run_to_end(query) -> None:
    query.awaitTermination()


def streaming_attribute_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Device-model counts kept current by a stream over the log."""
    work = new_work_dir(spark, "stream-counts")
    lines = streams.read_line_stream(spark, _arriving(folder, "click_log"), fmt="parquet")
    _run_to_end(streams.start_attribute_counts(lines, f"{work}/table", f"{work}/checkpoint",
                                               KEY_INDEX, MODEL_INDEX))
    _run_to_end(streams.start_line_quarantine(lines, f"{work}/quarantine", f"{work}/checkpoint-quarantine",
                                              MODEL_INDEX + 1))
    return streams.current_counts(spark, f"{work}/table", ["app_id", "attr"], "clicks")


def streaming_share_report(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON share report kept current by a stream over the log."""
    work = new_work_dir(spark, "stream-report")
    lines = streams.read_line_stream(spark, _arriving(folder, "click_log"), fmt="parquet")
    _run_to_end(streams.start_share_report(lines, f"{work}/table", f"{work}/checkpoint",
                                           KEY_INDEX, MODEL_INDEX))
    _run_to_end(streams.start_line_quarantine(lines, f"{work}/quarantine", f"{work}/checkpoint-quarantine",
                                              MODEL_INDEX + 1))
    return streams.current_reports(spark, f"{work}/table")


def streaming_dedup_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """First deliveries appended by a stream over the typed click table."""
    work = new_work_dir(spark, "stream-dedup")
    schema = _clicks(spark, folder).schema
    rows = streams.read_table_stream(spark, _arriving(folder, "app_clicks"), schema)
    _run_to_end(streams.start_first_deliveries(rows, f"{work}/table", f"{work}/checkpoint"))
    return streams.read_appended(spark, f"{work}/table")


def streaming_hourly_clicks_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Closed event-time hours per app from a stream over the typed click table."""
    work = new_work_dir(spark, "stream-hourly")
    schema = _clicks(spark, folder).schema
    rows = streams.read_table_stream(spark, _arriving(folder, "app_clicks"), schema)
    _run_to_end(streams.start_hourly_clicks(rows, f"{work}/table", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/table")


def streaming_events_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running events per user and type from a stream over the events table."""
    work = new_work_dir(spark, "stream-events")
    schema = read_table(spark, folder, "events").schema
    rows = streams.read_table_stream(spark, _arriving(folder, "events"), schema)
    _run_to_end(streams.start_event_type_counts(rows, f"{work}/table", f"{work}/checkpoint"))
    return streams.current_counts(spark, f"{work}/table", ["user_id", "event_type"], "events")


# --- estimates ----------------------------------------------------------------------

def approx_distinct_devices_per_app(spark: SparkSession, folder: str) -> DataFrame:
    """Per app, estimated distinct devices (HyperLogLog++) and exact clicks."""
    return approx.approx_distinct_per_key(_log(spark, folder), KEY_INDEX, 1)


def approx_heavy_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Per app, device models holding at least 5% of its clicks."""
    return approx.heavy_attributes(share_long_table(spark, folder))


def sampled_share_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Device-model shares per app estimated from a 1% sample of log lines."""
    return approx.sampled_shares(_log(spark, folder), 0.01)


def approx_app_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of clicks per app."""
    return approx.total_quantiles(logshare.app_totals(_log(spark, folder)))


def app_device_mix_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Apps grouped by the similarity of their device-model share profiles."""
    return share_profile_clusters(share_long_table(spark, folder))


# --- added: input quality and more share reports ---------------------------------------

def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines of every stored input, by source and first reason."""
    return quality.quarantine_summary(_log(spark, folder), _wide(spark, folder), _count_lines(spark, folder),
                                      _total_lines(spark, folder), read_table(spark, folder, "report_lines"))


def region_share_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per app, the share of clicks by region code (token 2), as JSON."""
    return logshare.direct_report(_log(spark, folder), KEY_INDEX, 2)


def share_change_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per app and device model, the change in its share of clicks from the day before."""
    first = dedup_clicks_by_id(spark, folder).where("app_id IS NOT NULL AND device_model IS NOT NULL")
    dated = first.withColumn("day", calendar_date(first, "click_ts")).where("day IS NOT NULL")
    return changes.share_change_by_day(dated, "app_id", "device_model", "day")


def wide_log_dedup_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per app, device-model shares of the wide log with each request counted once."""
    short = log_ops.short_lines(_wide(spark, folder), 12)
    write_lines(short.select(F.concat_ws("\t", "n_tokens", "value").alias("value")),
                new_work_dir(spark, "wide-requests-quarantine"))
    return share_table(widelog.distinct_request_lines(_wide(spark, folder), 1, 11), "app_id", "attr")
