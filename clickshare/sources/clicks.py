"""The typed click table and its JSON extension column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickshare.functions.jsonfields import (
    numbers_quoted,
    parse_object,
    scalar_text,
    strict_field_text,
)

EXT_KEYS = ["ch", "ab", "sdk.ver"]
EXT_NESTED = {"geo": ["city", "prov"]}


def first_deliveries(clicks: DataFrame, key: str = "click_id", order: str = "received_ts") -> DataFrame:
    """One row per ``key``: the row with the earliest ``order`` value.

    An aggregation, not a window: every task keeps only the earliest copy of
    each key it saw (partial aggregation) before the exchange, so a click
    re-delivered very many times never gathers its copies in one task.  Rows
    tied on (key, order) should be identical copies; if they are not, the
    smallest row (columns compared in table order, NULL first) is kept, so
    the choice never depends on partitioning.
    """
    others = [c for c in clicks.columns if c not in (key, order)]
    row = F.struct(F.col(order), *[F.col(c) for c in others])
    kept = clicks.groupBy(key).agg(F.min(row).alias("_row"))
    return kept.select(key, *[F.col("_row").getField(c).alias(c) for c in clicks.columns if c != key])


def ext_fields(clicks: DataFrame, ext: str = "ext") -> DataFrame:
    """Add ``ch``, ``ab``, ``city``, ``prov`` and ``sdk_ver`` read leniently from the JSON extension."""
    parsed = (clicks.withColumn("_ext", parse_object(ext, EXT_KEYS, EXT_NESTED))
              .withColumn("_quoted", parse_object(numbers_quoted(ext), EXT_KEYS, EXT_NESTED)))

    def text(*path: str) -> Column:
        leaf, quoted = F.col("_ext"), F.col("_quoted")
        for name in path:
            leaf, quoted = leaf.getField(name), quoted.getField(name)
        return scalar_text(leaf, quoted)

    return parsed.withColumns({
        "ch": text("ch"), "ab": text("ab"), "city": text("geo", "city"), "prov": text("geo", "prov"),
        "sdk_ver": text("sdk.ver"),
    }).drop("_ext", "_quoted")


def strict_channel(clicks: DataFrame, ext: str = "ext") -> DataFrame:
    """Add ``ch`` when the extension is standard JSON with key ``ch`` exactly once holding a string."""
    return clicks.withColumn("ch", strict_field_text(ext, "ch"))


def channel_quarantine(clicks: DataFrame, ext: str = "ext") -> DataFrame:
    """The clicks whose extension gives no single string channel, with their document."""
    return strict_channel(clicks.select("click_id", ext), ext).filter(F.col("ch").isNull()).select("click_id", ext)
