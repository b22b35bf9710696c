"""Readers for stored click counts and stored app totals.

Counts are lines ``app TAB attr TAB clicks``: fields are cut at every TAB, so
an empty attribute (two adjacent TABs) is kept; a line is valid when it has at
least three fields and field 2 is one or more ASCII digits fitting a signed
64-bit integer (``12.0``, ``''`` and ``-3`` are not); later fields are ignored.

Totals are lines ``app TAB total`` read with the positional tokenizer: valid
when token 1 is one or more ASCII digits fitting a signed 64-bit integer.

Stored files may repeat lines and may disagree with themselves.  Identical
valid lines count once; a pair (or an app) with two different values is a
conflict and is left out rather than resolved arbitrarily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql import SparkSession

from clickshare.functions.tokens import fits_long, token_at
from clickshare.operators.logs import rows_where, with_tokens


def _count_fields(value: str = "value"):
    fields = F.split(F.col(value), "\t", -1)
    valid = (F.size(fields) >= 3) & fits_long(F.get(fields, 2))
    return fields, valid


def read_stored_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """``(app_id, attr, clicks)`` of every valid count line, repeated lines included."""
    fields, valid = _count_fields(value)
    return rows_where(lines, valid, [F.get(fields, 0).alias("app_id"), F.get(fields, 1).alias("attr"),
                                     F.get(fields, 2).cast("long").alias("clicks")])


def _total_tokens(lines: DataFrame, value: str):
    tok = with_tokens(lines.select(value), value, "_tokens")
    valid = (F.size("_tokens") >= 2) & fits_long(token_at("_tokens", 1))
    return tok, valid


def read_stored_totals(lines: DataFrame, value: str = "value") -> DataFrame:
    """``(app_id, total)`` of every valid total line, repeated lines included."""
    tok, valid = _total_tokens(lines, value)
    return rows_where(tok, valid, [token_at("_tokens", 0).alias("app_id"),
                                   token_at("_tokens", 1).cast("long").alias("total")])


def parsed_count_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every count line with its ``app_id``, ``attr`` and ``clicks``, and whether it is ``valid``."""
    fields, valid = _count_fields(value)
    return lines.select(value, F.get(fields, 0).alias("app_id"), F.get(fields, 1).alias("attr"),
                        F.get(fields, 2).try_cast("long").alias("clicks"), F.coalesce(valid, F.lit(False)).alias("valid"))


def parsed_total_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every total line with its ``app_id`` and ``total``, and whether it is ``valid``."""
    tok, valid = _total_tokens(lines, value)
    return tok.select(value, token_at("_tokens", 0).alias("app_id"), token_at("_tokens", 1).try_cast("long").alias("total"),
                      F.coalesce(valid, F.lit(False)).alias("valid"))


def consistent_counts(counts: DataFrame) -> DataFrame:
    """One row per (app_id, attr) whose valid lines all agree; conflicting pairs are left out."""
    return (counts.groupBy("app_id", "attr")
            .agg(F.min("clicks").alias("clicks"), F.max("clicks").alias("_max"))
            .filter(F.col("clicks") == F.col("_max")).drop("_max"))


def consistent_totals(totals: DataFrame) -> DataFrame:
    """One row per app whose valid total lines all agree; conflicting apps are left out."""
    return (totals.groupBy("app_id")
            .agg(F.min("total").alias("total"), F.max("total").alias("_max"))
            .filter(F.col("total") == F.col("_max")).drop("_max"))


def count_conflicts(counts: DataFrame) -> DataFrame:
    """(app_id, attr) pairs stored with at least two different click values."""
    return (counts.groupBy("app_id", "attr")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("clicks").alias("n_values"),
                 F.min("clicks").alias("min_clicks"),
                 F.max("clicks").alias("max_clicks"))
            .filter(F.col("n_values") >= 2))


def total_conflicts(totals: DataFrame) -> DataFrame:
    """Apps stored with at least two different totals."""
    return (totals.groupBy("app_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("total").alias("n_values"),
                 F.min("total").alias("min_total"),
                 F.max("total").alias("max_total"))
            .filter(F.col("n_values") >= 2))


def staged_inputs(count_lines: DataFrame, total_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated, de-duplicated counts and totals for jobs that use both.

    Conflicting (app, attr) pairs are left out of the counts; an app whose
    stored totals conflict is left out of both sides, so it gets no report
    row rather than one divided by a missing total.
    """
    return without_conflicts(read_stored_counts(count_lines), read_stored_totals(total_lines))


def without_conflicts(counts: DataFrame, totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What :func:`staged_inputs` returns, from the rows of valid lines."""
    conflicting = total_conflicts(totals).select("app_id")
    return consistent_counts(counts).join(conflicting, on="app_id", how="left_anti"), consistent_totals(totals)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Stored counts text at ``path`` as validated ``(app_id, attr, clicks)`` rows, repeats included."""
    return read_stored_counts(spark.read.text(path))


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Stored totals text at ``path`` as validated ``(app_id, total)`` rows, repeats included."""
    return read_stored_totals(spark.read.text(path))


def conflicting_count_lines(counts: DataFrame, value: str = "value") -> DataFrame:
    """Of valid count lines with their fields, those whose (app, attr) pair has different counts, as stored."""
    return counts.join(count_conflicts(counts).select("app_id", "attr"), ["app_id", "attr"], "left_semi").select(value)


def conflicting_total_lines(totals: DataFrame, value: str = "value") -> DataFrame:
    """Of valid total lines with their fields, those of apps with different totals, as stored."""
    return totals.join(total_conflicts(totals).select("app_id"), "app_id", "left_semi").select(value)
