"""Merging new counts into stored counts, and comparing counts with totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_by_key(stored: DataFrame, batch: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Full outer merge on ``keys``: value = stored + batch, a missing side counting 0.

    Both sides must be unique on ``keys``; the merge is one shuffle join of
    aggregated rows.
    """
    keys = list(keys)
    b = batch.select(*keys, F.col(value).alias("_batch"))
    s = stored.select(*keys, F.col(value).alias("_stored"))
    merged = s.join(b, on=keys, how="full")
    return merged.select(*keys, (F.coalesce("_stored", F.lit(0)) + F.coalesce("_batch", F.lit(0)))
                         .cast("long").alias(value))


def counts_vs_totals(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Per app: sum of stored counts, stored total and a status label.

    ``no_total``, ``no_counts``, ``match``, ``total_larger`` or ``total_smaller``.
    """
    sums = counts.groupBy("app_id").agg(F.sum("clicks").cast("long").alias("counts_sum"))
    joined = sums.join(totals.select("app_id", "total"), on="app_id", how="full")
    status = (F.when(F.col("total").isNull(), "no_total")
              .when(F.col("counts_sum").isNull(), "no_counts")
              .when(F.col("counts_sum") == F.col("total"), "match")
              .when(F.col("total") > F.col("counts_sum"), "total_larger")
              .otherwise("total_smaller"))
    return joined.select("app_id", "counts_sum", "total", status.alias("status"))
