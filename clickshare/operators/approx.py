"""Estimates with stated error: distinct devices, heavy attributes, sampled shares, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickshare.operators.logs import line_fields
from clickshare.operators.shares import with_share


def approx_distinct_per_key(lines: DataFrame, key_index: int = 0, attr_index: int = 1,
                            relative_sd: float = 0.01) -> DataFrame:
    """``(app_id, devices_est, clicks)``: HyperLogLog++ distinct attribute tokens per key.

    One aggregation with mergeable sketches (partial aggregation per task);
    ``relative_sd`` 0.01 keeps the estimate well within 5% and is exact-ish
    for small counts.  Clicks are exact.  Lines lacking either token count nowhere.
    """
    fields = line_fields(lines, key_index, attr_index)
    good = F.col("app_id").isNotNull() & F.col("attr").isNotNull()
    return (fields.groupBy("app_id")
            .agg(F.approx_count_distinct(F.when(good, F.col("attr")), relative_sd).alias("devices_est"),
                 F.count(F.when(good, F.lit(1))).alias("clicks"))
            .filter(F.col("clicks") > 0)
            .select("app_id", F.greatest(F.col("devices_est"), F.lit(1)).cast("long").alias("devices_est"),
                    "clicks"))


def heavy_attributes(shares: DataFrame, threshold: float = 0.05, slack: float = 0.005) -> DataFrame:
    """``(app_id, attr, est_share)`` of attributes holding at least ``threshold`` of their key.

    The share table is built from counts aggregated per (key, attribute),
    which are already small, so shares are exact and well inside the error
    bound; pairs within ``slack`` below the threshold are reported as well.
    """
    return (shares.filter(F.col("share") >= threshold - slack)
            .select("app_id", "attr", F.col("share").alias("est_share")))


def sampled_shares(lines: DataFrame, fraction: float = 0.01, seed: int = 17,
                   key_index: int = 0, attr_index: int = 3) -> DataFrame:
    """``(app_id, attr, sample_lines, est_share)`` from a Bernoulli sample of lines.

    Each line is kept independently with probability ``fraction``; shares are
    computed over the kept good lines only, so the whole log is read but only
    the sample is tokenized and shuffled.
    """
    from clickshare.plans.logshare import attribute_counts

    sample = lines.sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = attribute_counts(sample, key_index, attr_index).withColumnRenamed("clicks", "sample_lines")
    return with_share(counts, "app_id", clicks="sample_lines", total="_kept", share="est_share").drop("_kept")


def total_quantiles(totals: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000,
                    value: str = "total") -> DataFrame:
    """``(q, value)``: approximate quantiles of per-key totals, plus the exact maximum as q = 1.0.

    ``percentile_approx`` merges Greenwald-Khanna summaries built per task;
    with ``accuracy`` 10000 the rank error is at most 0.01% of the key count.
    """
    qs = [float(q) for q in quantiles]
    agg = totals.agg(F.percentile_approx(value, qs, accuracy).alias("_v"), F.max(value).alias("_max"))
    pairs = [F.struct(F.lit(q).alias("q"), F.col("_v")[i].cast("long").alias("value")) for i, q in enumerate(qs)]
    pairs.append(F.struct(F.lit(1.0).alias("q"), F.col("_max").cast("long").alias("value")))
    return agg.select(F.inline(F.array(*pairs)))
