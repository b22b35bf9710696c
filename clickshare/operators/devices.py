"""What devices do across clicks, installs and apps: credit, shared audiences, sessions and reach.

Log rows are aggregated to one row per key and second, set member or day before
anything is ordered or paired.  So a device or app with a third of all rows gives
the later steps no more than the seconds, apps or days there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickshare.session import work_root

CLICK, INSTALL = "1", "2"
APPS_AT_ONCE = 256
PAIRS_PER_TASK = 1 << 20
SKETCH_BITS = 14  # 0.8 % standard error


def credit_latest_click(events: DataFrame) -> DataFrame:
    """As-of join of installs with the latest click of the same app and device, in one ordered pass.

    ``events`` holds ``app_id``, ``device_id``, ``event_time``, ``kind``, ``campaign`` and ``line``.
    Returns one row per app, device, second and kind (and campaign, for clicks) with ``events``, their
    number, and ``campaign``: a click's own, an install's that of the latest click at or before it, NULL
    without one.  Of several clicks in a second the one with the greatest ``line`` is the latest.
    """
    click = F.col("kind") == CLICK
    seconds = events.groupBy("app_id", "device_id", "event_time", "kind", F.when(click, F.col("campaign")).alias("own")).agg(
        F.count(F.lit(1)).alias("events"), F.max(F.when(click, F.col("line"))).alias("line"))
    so_far = (Window.partitionBy("app_id", "device_id").orderBy("event_time", "kind", "line")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return seconds.select("app_id", "device_id", "event_time", "kind", "events",
                          F.last("own", ignorenulls=True).over(so_far).alias("campaign"))


def campaign_installs(credited: DataFrame) -> DataFrame:
    """Per app and campaign with a click: ``clicks``, credited ``installs`` and ``install_rate``."""
    totals = credited.groupBy("app_id", "campaign").agg(
        F.sum(F.when(F.col("kind") == CLICK, F.col("events")).otherwise(0)).alias("clicks"),
        F.sum(F.when(F.col("kind") == INSTALL, F.col("events")).otherwise(0)).alias("installs"))
    return totals.withColumn("install_rate", F.col("installs") / F.col("clicks"))


def audience_overlap(visits: DataFrame, k: int = 10) -> DataFrame:
    """For each app the ``k`` apps whose sets of devices are most similar to its own (Jaccard), exactly.

    ``visits`` holds ``app_id`` and ``device_id``, repeated or not.  A device in many apps has its list of apps
    cut into parts of ``APPS_AT_ONCE``; each pair of parts is a row of its own, dealt to any task, whose
    pairs of apps are counted before they leave it.  The number of tasks follows that of the pairs, which can be
    far greater than the lists they come from, so that a task's memory does not grow with the log.
    """
    spark = visits.sparkSession
    work_root(spark)
    members = visits.distinct().checkpoint()
    apps = members.groupBy("device_id").agg(F.count(F.lit(1)).alias("n"))
    n_pairs = apps.agg(F.sum(F.expr("n * (n - 1) div 2"))).first()[0] or 0
    tasks = max(n_pairs // PAIRS_PER_TASK + 1, spark.sparkContext.defaultParallelism)
    sizes = members.groupBy("app_id").agg(F.count(F.lit(1)).alias("size"))
    lists = members.groupBy("device_id").agg(F.sort_array(F.collect_list("app_id")).alias("apps")).where(F.size("apps") > 1)
    last = F.floor((F.size("apps") - 1) / APPS_AT_ONCE).cast("int")

    def part(number: str) -> Column:
        return F.slice("apps", F.col(number) * APPS_AT_ONCE + 1, APPS_AT_ONCE)

    parts = (lists.select("device_id", "apps", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("i"))
             .select("device_id", "apps", "i", F.explode(F.sequence("i", "last")).alias("j"))
             .select("device_id", "i", "j", part("i").alias("left"), part("j").alias("right"))
             .repartition(tasks, "device_id", "i", "j"))
    pairs = (parts.select("right", F.explode("left").alias("a")).select("a", F.explode("right").alias("b"))
             .where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")))
    both = pairs.select("shared", F.inline(F.array(F.struct(F.col("a").alias("app_id"), F.col("b").alias("other_app")),
                                                   F.struct(F.col("b").alias("app_id"), F.col("a").alias("other_app")))))
    other_sizes = sizes.select(F.col("app_id").alias("other_app"), F.col("size").alias("other_size"))
    sized = both.repartition(tasks, "other_app").join(other_sizes, "other_app").repartition(tasks, "app_id").join(sizes, "app_id")
    similarity = F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared"))
    best = Window.partitionBy("app_id").orderBy(F.col("similarity").desc(), "other_app")
    return (sized.withColumn("similarity", similarity).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("app_id", "rank", "other_app", "shared", "similarity"))


def sessions(events: DataFrame, quiet_minutes: int = 30) -> DataFrame:
    """Split each device's events into sessions that end after more than ``quiet_minutes`` without one.

    ``events`` holds ``device_id``, ``event_time`` in whole seconds and ``app_id``, one row per event.
    """
    seconds = events.groupBy("device_id", "event_time", "app_id").agg(F.count(F.lit(1)).alias("events"))
    gap = f"{quiet_minutes * 60_000 + 500} milliseconds"  # an event exactly at the limit still belongs
    return (seconds.groupBy("device_id", F.session_window("event_time", gap).alias("session"))
            .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
                 F.sum("events").alias("events"), F.size(F.collect_set("app_id")).cast("long").alias("apps"))
            .drop("session"))


def device_sketches(clicks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One mergeable sketch of the distinct ``device_id`` values per key."""
    return clicks.groupBy(*keys).agg(F.hll_sketch_agg("device_id", SKETCH_BITS).alias("devices"))


def reach_up_to(daily: DataFrame, days: int = 7) -> DataFrame:
    """Estimated devices of each day and of the ``days`` days up to it, per app, from daily sketches alone."""
    later = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later")
    return (daily.select("app_id", "day", "devices", later)
            .groupBy("app_id", F.date_add("day", F.col("later")).alias("day"))
            .agg(F.hll_sketch_estimate(F.max(F.when(F.col("later") == 0, F.col("devices")))).alias("devices_1d"),
                 F.hll_sketch_estimate(F.hll_union_agg("devices")).alias(f"devices_{days}d"))
            .where("devices_1d IS NOT NULL"))
