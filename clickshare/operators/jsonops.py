"""JSON columns as DataFrame operations: one field, a nested field, or every entry of an object.

``strict=True`` fails the job (a runtime error) on any row whose document
does not give what is asked: not standard JSON, a missing, repeated or null
key, a parent that is not an object, or a leaf that is not a string.
``strict=False`` turns scalar leaves into text and gives NULL instead of
failing.  Keys are literal (``6.0.1`` and ``sdk.ver`` are single names).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickshare.functions.jsonfields import (
    field_text,
    nested_field_text,
    numbers_quoted,
    parse_object,
    require,
    scalar_text,
    strict_field_text,
    strict_nested_field_text,
    top_level_key_count,
    variant_type,
)


def extract_field(df: DataFrame, column: str, key: str, strict: bool = True, out: str = "value") -> DataFrame:
    """Add ``out``: the string at the literal top-level ``key`` of the JSON in ``column``."""
    if strict:
        return df.withColumn(out, require(strict_field_text(column, key), f"no single string at key {key!r}"))
    return df.withColumn(out, field_text(column, key))


def extract_nested_field(df: DataFrame, column: str, outer: str, inner: str, strict: bool = True,
                         out: str = "value") -> DataFrame:
    """Add ``out``: the string two levels down, ``outer`` then ``inner``."""
    if strict:
        return df.withColumn(out, require(strict_nested_field_text(column, outer, inner),
                                          f"no string at {outer!r} then {inner!r}"))
    return df.withColumn(out, nested_field_text(column, outer, inner))


def _object_items(column: str, outer: str) -> Column:
    """Sorted ``(key, value text, is_string)`` items of the object under ``outer`` (NULL if none)."""
    obj = parse_object(column, [outer]).getField(outer)
    entries = F.map_entries(F.try_variant_get(obj, "$", "map<string,variant>"))
    quoted = F.try_variant_get(parse_object(numbers_quoted(column), [outer]).getField(outer), "$",
                               "map<string,variant>")
    items = F.transform(entries, lambda e: F.struct(e["key"].alias("key"),
                                                    scalar_text(e["value"], quoted[e["key"]]).alias("value"),
                                                    (variant_type(e["value"]) == F.lit("STRING")).alias("is_string")))
    once = top_level_key_count(column, outer) == 1
    return F.when(once & variant_type(obj).startswith("OBJECT"), F.array_sort(items))


def flatten_object(df: DataFrame, column: str, outer: str, as_rows: bool = False, strict: bool = True,
                   out: str = "entries") -> DataFrame:
    """Every entry of the object under ``outer``, sorted by key.

    As text (``out``): ``key TAB value ,`` per entry, the last comma kept, the
    empty string for ``{}``.  With ``as_rows`` one row per entry with ``key``
    and ``value`` columns instead, which keeps keys containing commas
    unambiguous.  Strict mode requires every value to be a string.
    """
    items = _object_items(column, outer)
    pairs = F.transform(items, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))
    if strict:
        ok = items.isNotNull() & F.forall(items, lambda e: e["is_string"])
        checked = F.when(ok, pairs).otherwise(F.raise_error(F.lit(f"no object of strings under {outer!r}")))
    else:
        checked = F.when(F.forall(items, lambda e: e["value"].isNotNull()), pairs)
    if as_rows:
        return df.withColumn("_entries", checked).select(*df.columns, F.inline_outer("_entries"))
    text = F.array_join(F.transform(checked, lambda e: F.concat(e["key"], F.lit("\t"), e["value"], F.lit(","))), "")
    return df.withColumn(out, text)


__all__ = ["extract_field", "extract_nested_field", "flatten_object"]
