"""Share computations over a positional text log.

A line is *good* for a (key index, attribute index) pair when it has both
tokens; other lines are quarantined and count nowhere, neither in the
attribute counts nor in the totals.  Every line is grouped by its (possibly
missing) tokens and the groups of short lines are dropped after the partial
aggregation: the tokenizer runs once per line and the short lines cost one
aggregated row per key, not a second pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collections.abc import Iterable, Sequence

from clickshare.functions.tokens import token_at, validate_index
from clickshare.operators.logs import line_fields, needed_tokens, select_fields, short_lines, with_tokens
from clickshare.operators.shares import report_from_counts, with_share, with_share_text


def good_fields(lines: DataFrame, key_index: int = 0, attr_index: int = 3,
                value: str = "value") -> DataFrame:
    """``(app_id, attr)`` of every good line, repeated lines included."""
    return select_fields(lines, key_index, attr_index, on_error="drop", value=value)


def quarantined_lines(lines: DataFrame, key_index: int = 0, attr_index: int = 3,
                      value: str = "value") -> DataFrame:
    """The lines a share job with these indexes cannot use, with their token counts."""
    need = needed_tokens(validate_index(key_index, "key index"),
                         validate_index(attr_index, "attribute index"))
    return short_lines(lines, need, value)


def count_good(fields: DataFrame, keys: Sequence[str], good, clicks: str = "clicks") -> DataFrame:
    """Rows per ``keys`` over the rows where ``good`` holds.

    ``good`` must be constant within a group (it depends only on the keys).
    Every row is grouped and the groups of bad rows are dropped after the
    aggregation, so the condition never becomes a filter that Catalyst would
    push below the tokenizer and evaluate twice.
    """
    return (fields.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(clicks), F.max(good).alias("_good"))
            .filter(F.col("_good")).drop("_good"))


def attribute_counts(lines: DataFrame, key_index: int = 0, attr_index: int = 3,
                     value: str = "value") -> DataFrame:
    """``(app_id, attr, clicks)``: good lines per (key token, attribute token)."""
    fields = line_fields(lines, key_index, attr_index, value)
    good = F.col("app_id").isNotNull() & F.col("attr").isNotNull()
    return count_good(fields, ["app_id", "attr"], good)


def app_totals(lines: DataFrame, key_index: int = 0, min_tokens: int | None = None,
               value: str = "value") -> DataFrame:
    """``(app_id, total)``: lines per key token.

    By default every line with the key token counts (an empty line counts under
    the empty app id, a separators-only line nowhere); ``min_tokens`` restricts
    the count to lines with at least that many tokens.
    """
    key_index = validate_index(key_index, "key index")
    need = max(key_index + 1, min_tokens or 0)
    fields = line_fields(lines, key_index, None, value)
    counted = F.when(F.col("n_tokens") >= need, F.lit(1))
    return (fields.groupBy("app_id").agg(F.count(counted).alias("total"))
            .filter(F.col("total") > 0))


def share_long(lines: DataFrame, key_index: int = 0, attr_index: int = 3) -> DataFrame:
    """``(app_id, attr, clicks, total, share)`` over good lines."""
    return with_share(attribute_counts(lines, key_index, attr_index), "app_id")


def share_text_rows(lines: DataFrame, key_index: int = 0, attr_index: int = 3) -> DataFrame:
    """``(app_id, attr, share, share_text)``."""
    return with_share_text(share_long(lines, key_index, attr_index)).select(
        "app_id", "attr", "share", "share_text")


def direct_report(lines: DataFrame, key_index: int = 0, attr_index: int = 3) -> DataFrame:
    """``(app_id, json)``: the share report from the log alone, one document per app."""
    return report_from_counts(attribute_counts(lines, key_index, attr_index))


def multi_share_long(lines: DataFrame, key_index: int, attr_indexes: Iterable[int],
                     value: str = "value") -> DataFrame:
    """Share tables for several attribute positions from one scan.

    ``(attr_index, app_id, attr, clicks, total, share)``: for each index the
    good lines are those that have that token; each line is tokenized once and
    fanned out to one row per index before the partial aggregation.
    """
    key_index = validate_index(key_index, "key index")
    indexes = sorted({validate_index(i, "attribute index") for i in attr_indexes})
    tok = with_tokens(lines.select(value), value, "_tokens")
    fanned = tok.select(token_at("_tokens", key_index).alias("app_id"), F.inline(F.array(*[
        F.struct(F.lit(i).cast("int").alias("attr_index"), token_at("_tokens", i).alias("attr"))
        for i in indexes])))
    good = F.col("app_id").isNotNull() & F.col("attr").isNotNull()
    counts = count_good(fanned, ["attr_index", "app_id", "attr"], good)
    return with_share(counts, ["attr_index", "app_id"])


def distinct_per_key(lines: DataFrame, key_index: int = 0, attr_index: int = 1,
                     value: str = "value") -> DataFrame:
    """``(app_id, devices, clicks)``: exact distinct attribute tokens and good lines per key.

    Two aggregations of aggregated rows: (key, attribute) pairs first, then
    pairs per key, so a hot key is pre-aggregated in every task and no set of
    values is ever held for one key.
    """
    pairs = attribute_counts(lines, key_index, attr_index, value)
    return pairs.groupBy("app_id").agg(F.count(F.lit(1)).alias("devices"),
                                       F.sum("clicks").cast("long").alias("clicks"))
