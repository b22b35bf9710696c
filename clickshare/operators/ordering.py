"""Global positions without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickshare.session import work_root


def with_global_position(ordered: DataFrame, out: str = "pos") -> DataFrame:
    """Add the 1-based position of each row of an ordered DataFrame.

    ``row_number()`` over an unpartitioned window would pull every row into
    one task.  Instead the range-partitioned, sorted rows are checkpointed (so
    partition boundaries are fixed), each partition's row count is taken, and
    a row's position is its partition's offset plus its index inside the
    partition.  Only one row per partition is gathered, and that small
    offsets table is broadcast.
    """
    work_root(ordered.sparkSession)
    stable = ordered.checkpoint(eager=True)
    tagged = (stable.withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    positioned = tagged.join(F.broadcast(offsets), on="_pid", how="inner")
    return positioned.select(*ordered.columns, (F.col("_offset") + F.col("_local") + 1).alias(out))


def sort_by_key(df: DataFrame, *keys: str, position: str | None = None) -> DataFrame:
    """Rows in byte order of the text ``keys`` (``'100' < '20' < '9'``), optionally with their position.

    ``orderBy`` range-partitions the rows; the position, when asked for, is
    added without gathering them (see :func:`with_global_position`).
    """
    ordered = df.orderBy(*[F.col(k).cast("string") for k in keys])
    return with_global_position(ordered, position) if position else ordered
