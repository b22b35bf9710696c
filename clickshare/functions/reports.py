"""Rendering of per-key share reports as compact nested JSON documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def report_json_expr(key: Column, entries: Column) -> Column:
    """``{"KEY":{"ATTR":"SHARE",...}}`` from an array of ``struct(attr, share_text)``.

    Entries are sorted by attribute in code-point order (Spark compares
    strings by their UTF-8 bytes, which is code-point order), so the output is
    deterministic.  ``to_json`` writes compact JSON and escapes only quotes,
    backslashes and control characters; an empty array gives ``{"KEY":{}}``.
    Attributes must be distinct within one key.
    """
    inner = F.map_from_entries(F.array_sort(entries))
    return F.to_json(F.create_map(key, inner))
