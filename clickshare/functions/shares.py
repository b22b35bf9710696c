"""Share arithmetic and its text form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def share_expr(clicks: str | Column, total: str | Column) -> Column:
    """``clicks / total`` as an unrounded double fraction.

    A total of 0 (or a missing total, passed as 0) gives +Infinity, or NaN when
    the clicks are 0 as well, as double division does; the guard keeps ANSI
    mode from raising a division-by-zero error.  NULL clicks give NULL.
    """
    clicks, total = _col(clicks).cast("double"), _col(total).cast("double")
    return (
        F.when(clicks.isNull() | total.isNull(), F.lit(None).cast("double"))
        .when(total == 0.0,
              F.when(clicks == 0.0, F.lit(float("nan"))).otherwise(
                  F.when(clicks > 0, F.lit(float("inf"))).otherwise(F.lit(float("-inf")))))
        .otherwise(clicks / total)
    )


def share_text_expr(share: str | Column) -> Column:
    """The text form of a share used inside reports.

    The shortest decimal that reads back to the same double, in plain notation
    for 0.001 <= |x| < 10^7 (``0.25``, ``1.0``) and scientific otherwise
    (``5.0E-4``, ``1.0E7``), with ``Infinity``, ``-Infinity`` and ``NaN``.
    This is the JVM's double-to-text conversion, which Spark's cast uses.
    """
    return _col(share).cast("string")
