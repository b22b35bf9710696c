"""Input quality: why lines of each stored input were quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickshare.functions.tokens import fits_long, token_at
from clickshare.operators.logs import with_tokens
from clickshare.sources import stored
from clickshare.sources.reports import parse_reports
from clickshare.sources.wide import BID_PRICE, EVENT_TIME, LOG_DATE, RECEIVE_TIME, WIDE_TOKENS, \
    compact_date, compact_time, plain_decimal


def _reasons(df: DataFrame, source: str, reason) -> DataFrame:
    return (df.select(F.lit(source).alias("source"), reason.alias("reason"))
            .groupBy("source", "reason").agg(F.count(F.lit(1)).alias("lines"))
            .filter(F.col("reason").isNotNull()))


def narrow_log_reasons(lines: DataFrame, min_tokens: int = 4) -> DataFrame:
    tok = with_tokens(lines.select("value"), "value", "_tokens")
    return _reasons(tok, "click_log", F.when(F.size("_tokens") < min_tokens, F.lit(f"fewer_than_{min_tokens}_tokens")))


def wide_log_reasons(lines: DataFrame) -> DataFrame:
    t = "_tokens"
    tok = with_tokens(lines.select("value"), "value", t)
    reason = (F.when(F.size(t) != WIDE_TOKENS, F.lit("token_count"))
              .when(compact_time(token_at(t, EVENT_TIME)).isNull() | compact_time(token_at(t, RECEIVE_TIME)).isNull(),
                    F.lit("bad_time"))
              .when(compact_date(token_at(t, LOG_DATE)).isNull(), F.lit("bad_date"))
              .when(plain_decimal(token_at(t, BID_PRICE)).isNull(), F.lit("bad_price")))
    return _reasons(tok, "wide_log", reason)


def count_line_reasons(lines: DataFrame) -> DataFrame:
    fields = F.split(F.col("value"), "\t", -1)
    parse = _reasons(lines, "count_lines", F.when(F.size(fields) < 3, F.lit("fewer_than_3_fields"))
                     .when(~fits_long(F.get(fields, 2)), F.lit("bad_count")))
    valid = stored.read_stored_counts(lines)
    conflicting = stored.count_conflicts(valid).select("app_id", "attr")
    conflict_lines = valid.join(conflicting, on=["app_id", "attr"], how="left_semi")
    return parse.unionByName(_reasons(conflict_lines, "count_lines", F.lit("conflicting_count")))


def total_line_reasons(lines: DataFrame) -> DataFrame:
    tok = with_tokens(lines.select("value"), "value", "_tokens")
    parse = _reasons(tok, "total_lines", F.when(F.size("_tokens") < 2, F.lit("fewer_than_2_tokens"))
                     .when(~fits_long(token_at("_tokens", 1)), F.lit("bad_total")))
    valid = stored.read_stored_totals(lines)
    conflicting = stored.total_conflicts(valid).select("app_id")
    conflict_lines = valid.join(conflicting, on="app_id", how="left_semi")
    return parse.unionByName(_reasons(conflict_lines, "total_lines", F.lit("conflicting_total")))


def report_line_reasons(lines: DataFrame) -> DataFrame:
    return _reasons(parse_reports(lines), "report_lines", F.col("reason"))


def quarantine_summary(click_log: DataFrame, wide_log: DataFrame, count_lines: DataFrame,
                       total_lines: DataFrame, report_lines: DataFrame) -> DataFrame:
    """``(source, reason, lines)``: quarantined lines of every input by first reason."""
    parts = [narrow_log_reasons(click_log), wide_log_reasons(wide_log), count_line_reasons(count_lines),
             total_line_reasons(total_lines), report_line_reasons(report_lines)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
