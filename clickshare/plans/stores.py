"""Tables that grow or change by day: counts by batch, shares that late clicks revise, daily device sketches.

Each day is a folder of its own.  A write that stops half-way is not read, and the
next run writes it again: a batch counts once it has its completion marker, and
replaced days move into their table when all of them are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickshare.functions.tokens import token_at
from clickshare.operators.devices import device_sketches
from clickshare.sources.text import complete_subfolders, path_complete, path_exists
from clickshare.sources.wide import compact_date, wide_tokens

BATCH = "batch="
DAY_SHARES = ("app_id string, device_model string, clicks long, late_clicks long, first_share double, "
              "final_share double, day date")


def stage_daily_counts(lines: DataFrame, path: str, key_index: int = 1, attr_index: int = 11) -> DataFrame:
    """Count the lines of each log date by app and attribute, in one scan, and store them by date.

    A line belongs to the date in its last token.  Lines that do not end in one, or lack a token, are
    kept as they are in column ``line`` of the part without a date.
    """
    tokens = wide_tokens(lines)
    long_enough = F.size("_tokens") > max(key_index, attr_index)
    fields = tokens.select("value", F.when(long_enough, compact_date(F.get("_tokens", F.size("_tokens") - 1))).alias("log_date"),
                           token_at("_tokens", key_index).alias("app_id"), token_at("_tokens", attr_index).alias("attr"))
    dated = F.col("log_date").isNotNull()
    counts = fields.groupBy("log_date", F.when(dated, F.col("app_id")).alias("app_id"), F.when(dated, F.col("attr")).alias("attr"),
                            F.when(~dated, F.col("value")).alias("line")).agg(F.count(F.lit(1)).alias("clicks"))
    counts.write.mode("overwrite").partitionBy("log_date").parquet(path)
    schema = "app_id string, attr string, line string, clicks long, log_date date"
    return lines.sparkSession.read.schema(schema).parquet(path)


def apply_daily_batch(store: str, day: str, counts: DataFrame) -> bool:
    """Add the ``app_id``, ``attr``, ``clicks`` rows of one day to a store; False if it has that day already.

    Only the day's own counts are written, however large the store is.
    """
    path = f"{store}/{BATCH}{day}"
    if path_complete(counts.sparkSession, path):
        return False
    counts.select("app_id", "attr", "clicks").write.mode("overwrite").parquet(path)
    return True


def running_counts(spark: SparkSession, store: str, up_to: str | None = None) -> DataFrame:
    """The counts after the last batch, or after the batches of days until ``up_to``.

    With each pair's ``clicks`` come the number of ``batches`` that had it and the ``last_batch``.
    """
    names = [n for n in complete_subfolders(spark, store, BATCH) if up_to is None or n <= f"{BATCH}{up_to}"]
    if not names:
        return spark.createDataFrame([], "app_id string, attr string, clicks long, batches long, last_batch date")
    rows = spark.read.option("basePath", store).parquet(*(f"{store}/{n}" for n in names))
    return rows.groupBy("app_id", "attr").agg(F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("batches"),
                                              F.max(F.to_date(F.col("batch").cast("string"))).alias("last_batch"))


def day_shares(clicks: DataFrame) -> DataFrame:
    """Device-model shares per day and app, over all clicks and over those that came by the end of their day.

    ``clicks`` holds ``day``, ``received_day``, ``app_id`` and ``device_model``.
    """
    late = F.count(F.when(F.col("received_day") > F.col("day"), F.lit(1)))
    counts = clicks.groupBy("day", "app_id", "device_model").agg(F.count(F.lit(1)).alias("clicks"), late.alias("late_clicks"))
    app_day = Window.partitionBy("day", "app_id")  # one row per device model
    on_time = F.col("clicks") - F.col("late_clicks")
    return counts.select("app_id", "device_model", "clicks", "late_clicks",
                         F.try_divide(on_time, F.sum(on_time).over(app_day)).alias("first_share"),
                         (F.col("clicks") / F.sum("clicks").over(app_day)).alias("final_share"), "day")


def publish_days(shares: DataFrame, table: str) -> None:
    """Write shares stored by day; only the days that ``shares`` has are replaced."""
    (shares.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table))


def read_day_shares(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(DAY_SHARES).parquet(table)


def revise_late_days(clicks: DataFrame, table: str) -> None:
    """Bring the stored shares up to date with late clicks, rewriting the days they fall on and no others."""
    touched = clicks.where("received_day > day").select("day").distinct()
    publish_days(day_shares(clicks.join(touched, "day", "left_semi")), table)


def store_daily_devices(clicks: DataFrame, store: str) -> DataFrame:
    """Summarise the devices of each app and day that ``store`` does not have yet; returns all summaries.

    ``clicks`` holds ``app_id``, ``device_id`` and ``day``, a day that is over.
    """
    spark = clicks.sparkSession
    schema = "app_id string, devices binary, day date"
    known = []
    if path_exists(spark, store):
        known = [r.day for r in spark.read.schema(schema).parquet(store).select("day").distinct().collect()]  # a row a day
    new = clicks.where(~F.col("day").isin(known)) if known else clicks
    (device_sketches(new, ["app_id", "day"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(store))
    return spark.read.schema(schema).parquet(store)
