"""How shares change from one day to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickshare.operators.shares import share_table


def share_change_by_day(rows: DataFrame, key: str, attr: str, day: str) -> DataFrame:
    """``(key, attr, day, clicks, share, prev_share, change)`` for each day on which the key has rows.

    An attribute is listed on a day if the key has it then or had it the day
    before.  ``prev_share`` is NULL if the key had no rows the day before.  Only
    counts per key, attribute and day are joined.
    """
    shares = share_table(rows.select(key, attr, day), [key, day], attr)
    next_day = F.date_add(day, 1).alias(day)
    active = shares.select(key, day).distinct()
    before = shares.select(key, attr, next_day, F.col("share").alias("_before"))
    listed = shares.select(key, attr, day, "clicks", "share").join(before, [key, attr, day], "full")
    known = active.select(key, next_day, F.lit(True).alias("_known"))
    prev_share = F.when(F.col("_known"), F.coalesce("_before", F.lit(0.0)))
    return (listed.join(active, [key, day]).join(known, [key, day], "left")
            .select(key, attr, day, F.coalesce("clicks", F.lit(0)).alias("clicks"),
                    F.coalesce("share", F.lit(0.0)).alias("share"), prev_share.alias("prev_share"))
            .withColumn("change", F.col("share") - F.col("prev_share")))
