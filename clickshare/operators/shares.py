"""Counting, share-of-total tables and per-key share reports.

The plans here are written so Spark does the minimum of data movement:

* counts per (key, attribute) use partial (map-side) aggregation, so a hot key
  is summed inside each task before the exchange, and only aggregated rows are
  shuffled;
* totals are derived from those counts, not from a second scan of the input;
* share tables join counts to totals on the key; AQE broadcasts the totals
  when they prove small at run time and splits skewed partitions otherwise;
* the JSON report groups the counts of a key once and computes the total
  inside that group, so a report needs a single scan and two exchanges of
  already aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickshare.functions.reports import report_json_expr
from clickshare.functions.shares import share_expr, share_text_expr


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by_attribute(df: DataFrame, keys: str | Sequence[str], attr: str,
                       clicks: str = "clicks") -> DataFrame:
    """One row per observed (keys..., attr) with the number of rows."""
    keys = _keys(keys)
    return df.groupBy(*keys, attr).agg(F.count(F.lit(1)).alias(clicks))


def count_by_key(df: DataFrame, keys: str | Sequence[str], total: str = "total") -> DataFrame:
    """One row per observed key with the number of rows."""
    keys = _keys(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(total))


def with_share(counts: DataFrame, keys: str | Sequence[str], clicks: str = "clicks",
               total: str = "total", share: str = "share") -> DataFrame:
    """Add each key's total (sum of its counts) and the share of that total.

    Totals are summed from the counts with partial aggregation (a hot key is
    pre-summed in every task) and joined back on the key.  There is one total
    per key, so AQE broadcasts them when they prove small at run time, and
    otherwise the sort-merge join splits the partitions of hot keys: the count
    rows of one key are never gathered in one task, whatever the attribute's
    cardinality.  The join is null-safe so Catalyst infers no extra filter;
    both sides then share one plan and AQE runs the counting stage once.
    """
    keys = _keys(keys)
    totals = counts.groupBy(*keys).agg(F.sum(clicks).alias(total))
    renamed = totals.select(*[F.col(k).alias(f"_total_key_{i}") for i, k in enumerate(keys)], total)
    cond = None
    for i, k in enumerate(keys):
        c = counts[k].eqNullSafe(renamed[f"_total_key_{i}"])
        cond = c if cond is None else cond & c
    joined = counts.join(renamed, on=cond, how="inner")
    return (joined.select(*counts.columns, total)
            .withColumn(share, share_expr(clicks, total)))


def share_table(df: DataFrame, keys: str | Sequence[str], attr: str, clicks: str = "clicks",
                total: str = "total", share: str = "share") -> DataFrame:
    """The long share table ``(keys..., attr, clicks, total, share)``."""
    counts = count_by_attribute(df, keys, attr, clicks)
    return with_share(counts, keys, clicks, total, share)


def with_share_text(df: DataFrame, share: str = "share", out: str = "share_text") -> DataFrame:
    """Add the report text form of a share column."""
    return df.withColumn(out, share_text_expr(share))


def collect_share_map(df: DataFrame, key: str = "app_id", attr: str = "attr",
                      value: str = "share_text", out: str = "shares") -> DataFrame:
    """Fold a key's rows into one ``map<attr, value>``; a NULL attribute adds no entry.

    Duplicate attributes within a key are an error (Spark raises
    ``DUPLICATED_MAP_KEY``), never a silent last-one-wins.
    """
    entry = F.when(F.col(attr).isNotNull(), F.struct(F.col(attr), F.col(value)))
    return df.groupBy(key).agg(F.map_from_entries(F.array_sort(F.collect_list(entry))).alias(out))


def _entries_with_shares(entries: Column, total: Column) -> Column:
    return F.transform(entries, lambda e: F.struct(
        e["attr"].alias("attr"), share_text_expr(share_expr(e["clicks"], total)).alias("share")))


def report_from_counts(counts: DataFrame, key: str = "app_id", attr: str = "attr",
                       clicks: str = "clicks", out_key: str = "app_id") -> DataFrame:
    """``(app_id, json)``: one JSON share document per key, total = sum of its counts.

    ``counts`` holds one row per (key, attr).  The key's rows are grouped once
    (partial aggregation runs before the exchange) and the same aggregation
    sums the total, so the shares need no join.  The document of one key
    holds all its attributes, so use the long table for attributes with
    unbounded values per key.
    """
    entry = F.struct(F.col(attr).cast("string").alias("attr"), F.col(clicks).alias("clicks"))
    grouped = counts.groupBy(key).agg(F.collect_list(entry).alias("entries"),
                                      F.sum(clicks).alias("_total"))
    key_text = F.col(key).cast("string")
    return grouped.select(key_text.alias(out_key), report_json_expr(
        key_text, _entries_with_shares(F.col("entries"), F.col("_total"))).alias("json"))


def report_from_counts_and_totals(counts: DataFrame, totals: DataFrame, key: str = "app_id",
                                  attr: str = "attr", clicks: str = "clicks",
                                  total: str = "total") -> DataFrame:
    """``(app_id, json)`` from counts and separately known totals, full outer on the key.

    A key with counts but no total divides by 0 (``Infinity``, ``NaN`` for 0
    clicks); a key with a total but no counts gives ``{"KEY":{}}``.  Shares are
    not corrected when stale totals make them exceed 1.  Both inputs must be
    unique on their keys; each has at most one row per key after grouping, so
    the join moves one row per key.
    """
    entry = F.struct(F.col(attr).alias("attr"), F.col(clicks).alias("clicks"))
    grouped = counts.groupBy(key).agg(F.collect_list(entry).alias("entries"))
    joined = grouped.join(totals.select(key, total), on=key, how="full")
    empty = F.array().cast("array<struct<attr:string,clicks:bigint>>")
    entries = F.coalesce(F.col("entries"), empty)
    the_total = F.coalesce(F.col(total), F.lit(0).cast("long"))
    return joined.select(F.col(key).alias("app_id"),
                         report_json_expr(F.col(key), _entries_with_shares(entries, the_total)).alias("json"))


def join_counts_totals(counts: DataFrame, totals: DataFrame, key: str = "app_id",
                       attr: str = "attr", clicks: str = "clicks", total: str = "total",
                       share: str = "share") -> DataFrame:
    """Long full-outer join of counts with totals, with shares.

    One row per (key, attr) count, total 0 when the key has none; a key with a
    total but no counts gives one row with attr, clicks and share NULL.

    Written as a left join of the counts (AQE may broadcast the per-key
    totals or split a hot key's partition, which it cannot do for a full
    outer join) plus the totals of keys without counts, found with an anti
    join against the distinct keys of the counts.
    """
    the_total = F.coalesce(F.col(total), F.lit(0).cast("long"))
    t = totals.select(key, total)
    with_totals = (counts.select(key, attr, clicks).join(t, on=key, how="left")
                   .select(key, attr, clicks, the_total.alias(total),
                           share_expr(clicks, the_total).alias(share)))
    lonely = (t.join(counts.select(key).distinct(), on=key, how="left_anti")
              .select(key, F.lit(None).cast(counts.schema[attr].dataType).alias(attr),
                      F.lit(None).cast(counts.schema[clicks].dataType).alias(clicks),
                      the_total.alias(total), F.lit(None).cast("double").alias(share)))
    return with_totals.unionByName(lonely)


def top_attributes(shares: DataFrame, k: int, key: str = "app_id", attr: str = "attr",
                   clicks: str = "clicks", rank: str = "rank") -> DataFrame:
    """The ``k`` most clicked attributes of each key, ties broken by attribute.

    Ranks with a window over the aggregated share rows of one key.
    """
    w = Window.partitionBy(key).orderBy(F.col(clicks).desc(), F.col(attr).asc())
    return (shares.withColumn(rank, F.row_number().over(w))
            .filter(F.col(rank) <= k))


def share_report(df: DataFrame, key: str, attr: str) -> DataFrame:
    """``(app_id, json)``: the share report of any table, by ``key`` and ``attr`` columns.

    Rows with a NULL key or attribute count nowhere (a missing value is
    treated like a missing token); keys are written as text.
    """
    kept = df.filter(F.col(key).isNotNull() & F.col(attr).isNotNull())
    counts = kept.groupBy(F.col(key).cast("string").alias("app_id"),
                          F.col(attr).cast("string").alias("attr")).agg(F.count(F.lit(1)).alias("clicks"))
    return report_from_counts(counts)


def staged_share_report(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """``(app_id, json)`` from ``(app_id, attr, clicks)`` counts and ``(app_id, total)`` totals."""
    return report_from_counts_and_totals(counts, totals)


def join_log(counts: DataFrame, clicks: DataFrame, key: str = "app_id") -> DataFrame:
    """Counts joined to totals counted from click rows (one row per click, with ``key``)."""
    totals = clicks.groupBy(key).agg(F.count(F.lit(1)).alias("total"))
    return join_counts_totals(counts, totals, key=key)


def join_totals(counts: DataFrame, totals: DataFrame, key: str = "app_id") -> DataFrame:
    """Counts joined to stored totals on ``key``, full outer, with shares."""
    return join_counts_totals(counts, totals, key=key)
