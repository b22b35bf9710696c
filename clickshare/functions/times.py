"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

MICROS_PER_DAY = 86_400_000_000


def hour_of(wall_clock: str | Column) -> Column:
    """A ``timestamp_ntz`` truncated to the start of its hour, as ``timestamp_ntz``.

    Built from the wall-clock fields, so no time zone (and no daylight-saving
    gap) is involved.
    """
    c = F.col(wall_clock) if isinstance(wall_clock, str) else wall_clock
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def calendar_date(df: DataFrame, column: str) -> Column:
    """The date of a timestamp column: the wall-clock date of a ``timestamp_ntz``,
    the UTC date of an instant (``timestamp``), whatever the session time zone."""
    if isinstance(df.schema[column].dataType, TimestampNTZType):
        return F.to_date(F.col(column))
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(column)) / F.lit(MICROS_PER_DAY)).cast("int"))
