"""Reading stored share reports: one JSON document per line, ``{"APP":{"ATTR":"SHARE",...}}``.

A line is a valid report when it is standard JSON whose top level is an
object with exactly one key (the app) whose value is an object in which every
value is a string, and no key repeats at either level.  Other lines are
classified by the first problem found: ``malformed`` (empty or not standard
JSON), ``shape``, ``repeated_key`` or ``non_string_share``.

Spark's JSON readers either reject or silently resolve repeated keys, so
this check is a small Arrow-batched Python parser over the line text; the
stored report has one line per app, so it grows with the number of apps, not
with clicks.  Everything after the parse is built-in DataFrame work.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Ship this module's code with the UDF so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPORT_SCHEMA = StructType([
    StructField("reason", StringType()),
    StructField("app_id", StringType()),
    StructField("entries", ArrayType(StructType([StructField("attr", StringType()),
                                                 StructField("share_text", StringType())]))),
])


class _Members(list):
    """The (name, value) members of one JSON object, in document order."""


def _reject_constant(name):
    raise ValueError(f"non-standard JSON constant {name}")


def classify_report(text):
    """``(reason, app_id, entries)`` for one stored report line; reason is None when valid."""
    if text is None or text == "":
        return "malformed", None, None
    try:
        doc = json.loads(text, object_pairs_hook=_Members, parse_constant=_reject_constant)
        if "\\u" in text:  # half of a surrogate pair is no character, and no text column can hold it
            json.dumps(doc, ensure_ascii=False).encode()
    except (ValueError, RecursionError):
        return "malformed", None, None
    if not isinstance(doc, _Members) or len({name for name, _ in doc}) != 1:
        return "shape", None, None
    inner = doc[0][1]
    if not isinstance(inner, _Members) or any(not isinstance(v, _Members) for _, v in doc):
        return "shape", None, None
    if len(doc) > 1 or len({name for name, _ in inner}) != len(inner):
        return "repeated_key", None, None
    if any(not isinstance(v, str) for _, v in inner):
        return "non_string_share", None, None
    return None, doc[0][0], [{"attr": k, "share_text": v} for k, v in inner]


@F.pandas_udf(REPORT_SCHEMA)
def parse_report_udf(lines: pd.Series) -> pd.DataFrame:
    parsed = [classify_report(t) for t in lines]
    return pd.DataFrame({
        "reason": [p[0] for p in parsed],
        "app_id": [p[1] for p in parsed],
        "entries": [p[2] for p in parsed],
    })


def parse_reports(lines: DataFrame, value: str = "value") -> DataFrame:
    """``(value, reason, app_id, entries)`` for every stored report line."""
    parsed = lines.select(value, parse_report_udf(F.col(value)).alias("_r"))
    return parsed.select(value, "_r.reason", "_r.app_id", "_r.entries")


def valid_reports(parsed: DataFrame) -> DataFrame:
    """The valid report lines: ``(app_id, entries)``."""
    return parsed.filter(F.col("reason").isNull()).select("app_id", "entries")


def report_quarantine(parsed: DataFrame, value: str = "value") -> DataFrame:
    """The invalid report lines with the first problem found: ``(value, reason)``."""
    return parsed.filter(F.col("reason").isNotNull()).select(value, "reason")
