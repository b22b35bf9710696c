"""Operators over parsed stored reports: flattening, checks and comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def report_entries(valid: DataFrame) -> DataFrame:
    """One row per entry of every valid report: ``(app_id, attr, share_text)``."""
    return valid.select("app_id", F.inline("entries"))


def report_entry_text(valid: DataFrame) -> DataFrame:
    """Per valid report, its entries sorted by attribute as ``attr TAB share ,`` pairs."""
    sorted_entries = F.array_sort("entries")
    text = F.array_join(F.transform(sorted_entries, lambda e: F.concat(
        e["attr"], F.lit("\t"), e["share_text"], F.lit(","))), "")
    return valid.select("app_id", text.alias("entries"))


def share_sum_check(valid: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Per valid report: entry count, sum of its shares read as doubles, and whether it is 1.

    A share text that does not read as a number makes the sum NULL; NaN or
    NULL sums are not ok; an empty report sums to 0.0.
    """
    total = F.aggregate("entries", F.lit(0.0).cast("double"),
                        lambda acc, e: acc + e["share_text"].try_cast("double"))
    return (valid.select("app_id", F.size("entries").cast("int").alias("n_entries"), total.alias("share_sum"))
            .withColumn("ok", F.coalesce(~F.isnan("share_sum") & (F.abs(F.col("share_sum") - 1.0) <= tolerance),
                                         F.lit(False))))


def lines_per_app(valid: DataFrame) -> DataFrame:
    """Per app: how many valid report lines it has, and the sorted entries of one of them."""
    return valid.groupBy("app_id").agg(F.count(F.lit(1)).alias("n_lines"),
                                       F.max(F.array_sort("entries")).alias("entries"))


def share_drift(valid: DataFrame, fresh_shares: DataFrame) -> DataFrame:
    """Stored shares against fresh ones per (app_id, attr), full outer.

    Stored shares come only from apps with exactly one valid report line.
    """
    single = lines_per_app(valid).filter(F.col("n_lines") == 1)
    old = single.select("app_id", F.inline("entries")).select(
        "app_id", "attr", F.col("share_text").try_cast("double").alias("old_share"))
    new = fresh_shares.select("app_id", "attr", F.col("share").alias("new_share"))
    joined = old.join(new, on=["app_id", "attr"], how="full")
    return joined.select("app_id", "attr", "old_share", "new_share",
                         (F.col("new_share") - F.col("old_share")).alias("delta"))


def app_diff(valid: DataFrame, fresh_text: DataFrame) -> DataFrame:
    """Per app: ``ambiguous``, ``added``, ``removed``, ``same`` or ``changed``.

    ``fresh_text`` holds ``(app_id, attr, share_text)`` rows of the fresh report.
    """
    stored = lines_per_app(valid).select("app_id", "n_lines", F.col("entries").alias("_old"))
    fresh = fresh_text.groupBy("app_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("attr"), F.col("share_text")))).alias("_new"))
    joined = stored.join(fresh, on="app_id", how="full")
    status = (F.when(F.col("n_lines") > 1, "ambiguous")
              .when(F.col("n_lines").isNull(), "added")
              .when(F.col("_new").isNull(), "removed")
              .when(F.col("_old") == F.col("_new"), "same")
              .otherwise("changed"))
    return joined.select("app_id", status.alias("status"))
