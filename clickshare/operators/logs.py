"""Operators over raw log lines: tokenizing, positional projection, quarantine
of short lines, token filters and the log/counts union.

Tokenizing is the expensive step of every log job, so these operators make
sure it runs once per line:

* :func:`with_tokens` computes the separator rewrite in its own projection,
  which Catalyst keeps (it does not inline a costly expression used twice);
* row-level selections use :func:`rows_where`, a zero-or-one-row generator,
  so no ``Filter`` is pushed below the tokenizer (a pushed filter would
  re-evaluate it);
* aggregations group every line and drop the groups of short lines after the
  partial aggregation (see :mod:`clickshare.plans.logshare`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickshare.functions.tokens import (
    ascii_digits,
    joined_expr,
    token_at,
    tokens_from_joined,
    validate_index,
)


def with_tokens(df: DataFrame, value: str = "value", tokens: str = "tokens") -> DataFrame:
    """Add the positional tokens of each line (see :mod:`clickshare.functions.tokens`)."""
    return (df.withColumn("_joined", joined_expr(value))
            .withColumn(tokens, tokens_from_joined(value, "_joined"))
            .drop("_joined"))


def tokenize(df: DataFrame, value: str = "value", tokens: str = "tokens",
             n_tokens: str = "n_tokens") -> DataFrame:
    """Add the positional tokens of each line and their count."""
    return with_tokens(df, value, tokens).withColumn(n_tokens, F.size(tokens).cast("int"))


def rows_where(df: DataFrame, condition: Column, columns: Sequence[Column]) -> DataFrame:
    """Rows for which ``condition`` holds, projected to ``columns``.

    Each input row yields zero or one output row through a generator, the
    DataFrame form of ``flatMap``; inputs computed earlier (the tokens) are
    evaluated once instead of once more inside a pushed-down filter.
    """
    row = F.struct(*columns)
    return df.select(F.inline(F.array_compact(F.array(F.when(condition, row)))))


def needed_tokens(key_index: int, attr_index: int | None) -> int:
    """How many tokens a line needs so both positions exist."""
    return max(key_index, attr_index if attr_index is not None else 0) + 1


def line_fields(df: DataFrame, key_index: int = 0, attr_index: int | None = None,
                value: str = "value", key: str = "app_id", attr: str = "attr",
                keep: Sequence[str] = ()) -> DataFrame:
    """``(keep..., app_id[, attr], n_tokens)`` for every line, NULL where a token is missing."""
    key_index = validate_index(key_index, "key index")
    if attr_index is not None:
        attr_index = validate_index(attr_index, "attribute index")
    source = list(keep) + ([value] if value not in keep else [])
    tok = with_tokens(df.select(*source), value, "_tokens")
    cols = [F.col(c) for c in keep] + [token_at("_tokens", key_index).alias(key)]
    if attr_index is not None:
        cols.append(token_at("_tokens", attr_index).alias(attr))
    cols.append(F.size("_tokens").cast("int").alias("n_tokens"))
    return tok.select(*cols)


def select_fields(df: DataFrame, key_index: int = 0, attr_index: int | None = None,
                  on_error: str = "fail", value: str = "value", key: str = "app_id",
                  attr: str = "attr") -> DataFrame:
    """Project each line to ``(app_id[, attr])`` by position.

    ``on_error='fail'`` (the default) raises a runtime error when a line
    lacking a token is met, so no partial result is produced; ``'drop'``
    leaves such lines out (the share jobs quarantine them instead).
    Indexes are checked before any data is read.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    key_index = validate_index(key_index, "key index")
    if attr_index is not None:
        attr_index = validate_index(attr_index, "attribute index")
    need = needed_tokens(key_index, attr_index)
    tok = with_tokens(df.select(value), value, "_tokens")
    cols = [token_at("_tokens", key_index).alias(key)]
    if attr_index is not None:
        cols.append(token_at("_tokens", attr_index).alias(attr))
    long_enough = F.size("_tokens") >= need
    if on_error == "drop":
        return rows_where(tok, long_enough, cols)
    failure = F.raise_error(F.concat(F.lit(f"log line has fewer than {need} tokens: "), F.col(value)))
    # the number of rows depends on the check, so it runs even if no column is used
    checked = F.when(long_enough, F.array(F.struct(*cols))).otherwise(failure)
    return tok.select(F.inline(checked))


def short_lines(df: DataFrame, min_tokens: int, value: str = "value") -> DataFrame:
    """Quarantine: the lines with fewer than ``min_tokens`` tokens, with their count."""
    tok = with_tokens(df.select(value), value, "_tokens")
    n = F.size("_tokens").cast("int")
    return rows_where(tok, n < min_tokens, [F.col(value), n.alias("n_tokens")])


def digit_tokens(df: DataFrame, value: str = "value") -> DataFrame:
    """Every token occurrence made only of ASCII digits (the empty token too), with its position."""
    tok = with_tokens(df.select(value), value, "_tokens")
    exploded = tok.select(F.posexplode("_tokens").alias("pos", "token"))
    return (exploded.filter(ascii_digits("token", allow_empty=True))
            .select("token", F.col("pos").cast("int").alias("pos")))


def rows_with_digits(df: DataFrame, column: str, negate: bool = False) -> DataFrame:
    """Rows whose ``column`` is zero or more ASCII digits (``negate``: exactly the other rows).

    The empty string passes; ``-1``, ``1.5`` and non-ASCII digits do not.  A
    NULL value fails both ways, as SQL predicates do.
    """
    digits = ascii_digits(column, allow_empty=True)
    return df.filter(~digits if negate else digits)


def lines_containing(df: DataFrame, marker: str, negate: bool = False,
                     value: str = "value") -> DataFrame:
    """Lines that contain ``marker`` literally (``negate``: exactly the other lines)."""
    has = F.col(value).contains(F.lit(marker))
    return df.filter(~has if negate else has).select(value)


def union_log_and_counts(log: DataFrame, count_lines: DataFrame, value: str = "value") -> DataFrame:
    """Log clicks and stored counts in one ``(app_id, payload)`` shape, duplicates kept.

    A log line with at least one token gives ``(token 0, '1')``; a count line
    with at least three TAB-separated fields gives ``(field 0, field 1 TAB field 2)``.
    """
    tok = with_tokens(log.select(value), value, "_tokens")
    clicks = rows_where(tok, F.size("_tokens") >= 1,
                        [token_at("_tokens", 0).alias("app_id"), F.lit("1").alias("payload")])
    fields = F.split(F.col(value), "\t", -1)
    counts = rows_where(count_lines.select(value), F.size(fields) >= 3,
                        [fields[0].alias("app_id"),
                         F.concat_ws("\t", fields[1], fields[2]).alias("payload")])
    return clicks.unionByName(counts)


def sum_digit_payloads(union: DataFrame) -> DataFrame:
    """Per app, the sum as doubles of payloads made only of ASCII digits (empty counts 0)."""
    p = F.col("payload")
    amount = F.when(ascii_digits(p, allow_empty=True),
                    F.coalesce(p.try_cast("double"), F.lit(0.0))).otherwise(F.lit(0.0))
    return union.groupBy("app_id").agg(F.sum(amount).alias("total"))
