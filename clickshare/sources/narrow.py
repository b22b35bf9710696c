"""The narrow click log as a typed table.

Intended layout, 7 tokens: ``app_id device_id region_code device_model
os_version flag_a flag_b``.  A line is well formed when it has exactly 7
tokens and both flags are ASCII digits fitting a 32-bit integer; every other
line is quarantined with its text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickshare.functions.tokens import fits_int, token_at
from clickshare.operators.logs import rows_where, with_tokens

NARROW_TOKENS = 7
TEXT_FIELDS = ["app_id", "device_id", "region_code", "device_model", "os_version"]
FLAG_FIELDS = ["flag_a", "flag_b"]


def _well_formed():
    return ((F.size("_tokens") == NARROW_TOKENS) & fits_int(token_at("_tokens", 5))
            & fits_int(token_at("_tokens", 6)))


def parse_click_log(lines: DataFrame, value: str = "value") -> DataFrame:
    """Typed rows of the well-formed lines, repeated lines included."""
    tok = with_tokens(lines.select(value), value, "_tokens")
    cols = [token_at("_tokens", i).alias(name) for i, name in enumerate(TEXT_FIELDS)]
    cols += [token_at("_tokens", 5 + i).cast("int").alias(name) for i, name in enumerate(FLAG_FIELDS)]
    return rows_where(tok, _well_formed(), cols)


def typed_click_log(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every line once: the typed columns of well-formed lines, and in ``line`` the text of all others."""
    tok = with_tokens(lines.select(value), value, "_tokens")
    cols = [token_at("_tokens", i).alias(name) for i, name in enumerate(TEXT_FIELDS)]
    cols += [token_at("_tokens", 5 + i).try_cast("int").alias(name) for i, name in enumerate(FLAG_FIELDS)]
    return tok.select(F.when(~F.coalesce(_well_formed(), F.lit(False)), F.col(value)).alias("line"), *cols)


def click_log_quarantine(lines: DataFrame, value: str = "value") -> DataFrame:
    """The lines without the 7-token layout, as stored."""
    tok = with_tokens(lines.select(value), value, "_tokens")
    return rows_where(tok, ~F.coalesce(_well_formed(), F.lit(False)), [F.col(value)])
