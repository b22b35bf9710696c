"""Positional tokenizer for raw log lines and small text predicates.

A log line is cut into tokens the way the share jobs have always cut it:

1. every run of ASCII white space (space, TAB, LF, CR, FF, VT) becomes one ``;``;
2. all ``;`` at the very end of the line are removed;
3. the rest is split at each ``;``, keeping empty tokens.

So ``a; b`` gives ``a``, ``''``, ``b`` (a ``;`` does not collapse), leading
white space gives an empty first token, an empty line gives one empty token and
a line of separators only gives no tokens at all.  No-break, ideographic and
other non-ASCII spaces are ordinary characters.  Everything is a JVM-side
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s is ASCII-only: [ \t\n\x0B\f\r].
_WHITESPACE_RUN = r"\s+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def joined_expr(line: str | Column) -> Column:
    """The line with white space runs turned into ``;`` and trailing ``;`` removed.

    Splitting this text at the single character ``;`` gives the tokens; a
    one-character literal split avoids compiling a pattern per row.
    """
    return F.rtrim(F.regexp_replace(_col(line), _WHITESPACE_RUN, ";"), F.lit(";"))


def tokens_from_joined(line: str | Column, joined: str | Column) -> Column:
    """Tokens from the output of :func:`joined_expr` (see the module rules)."""
    line, joined = _col(line), _col(joined)
    return (F.when((joined == F.lit("")) & (line != F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(joined, ";", -1)))


def tokenize_expr(line: str | Column) -> Column:
    """``array<string>`` of the positional tokens of ``line`` (NULL stays NULL).

    A single expression, convenient for small inputs; on large inputs prefer
    :func:`clickshare.operators.logs.with_tokens`, which evaluates the
    separator rewrite once per row.
    """
    return tokens_from_joined(line, joined_expr(line))


def token_at(tokens: str | Column, index: int) -> Column:
    """Token at a 0-based position, NULL when the line is too short."""
    return F.get(_col(tokens), F.lit(index))


def validate_index(index, name: str = "index") -> int:
    """Check a positional index before any data is read.

    Accepts an ``int`` or a decimal string; rejects negatives, booleans and
    anything that is not a whole number.
    """
    if isinstance(index, bool):
        raise ValueError(f"{name} must be a non-negative integer, got {index!r}")
    if isinstance(index, str):
        text = index.strip()
        if not text.isascii() or not text.isdigit():
            raise ValueError(f"{name} must be a non-negative integer, got {index!r}")
        index = int(text)
    if not isinstance(index, int) or index < 0:
        raise ValueError(f"{name} must be a non-negative integer, got {index!r}")
    return index


def ascii_digits(c: str | Column, allow_empty: bool = False) -> Column:
    """True when the whole value is ASCII digits 0-9 (``allow_empty``: zero or more)."""
    pattern = r"\A[0-9]*\z" if allow_empty else r"\A[0-9]+\z"
    return _col(c).rlike(pattern)


def fits_long(c: str | Column) -> Column:
    """True when the value is one or more ASCII digits that fit a signed 64-bit integer."""
    c = _col(c)
    return ascii_digits(c) & c.try_cast("long").isNotNull()


def fits_int(c: str | Column) -> Column:
    """True when the value is one or more ASCII digits that fit a signed 32-bit integer."""
    c = _col(c)
    return ascii_digits(c) & c.try_cast("int").isNotNull()
