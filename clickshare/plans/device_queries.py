"""Named queries on devices, campaigns and days, over a folder of tables.

Like :mod:`clickshare.plans.catalog`: each takes a session and a folder that holds
the tables as ``<name>.parquet``.  Lines a query cannot use are stored apart in the
same pass that reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickshare.functions.times import calendar_date
from clickshare.functions.tokens import token_at
from clickshare.operators import devices
from clickshare.operators.logs import line_fields
from clickshare.operators.shares import with_share
from clickshare.plans import jobs, logshare, stores
from clickshare.session import new_work_dir
from clickshare.sources.clicks import first_deliveries
from clickshare.sources.text import read_report, read_table, split_rows, write_table
from clickshare.sources.wide import compact_time, request_id, wide_tokens
from clickshare.streaming import installs
from clickshare.streaming.jobs import read_line_stream


def install_attribution_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per app and campaign: clicks, and the installs whose device clicked that campaign last."""
    work = new_work_dir(spark, "attribution")
    tokens = wide_tokens(read_table(spark, folder, "wide_log"))
    event = tokens.select(
        F.col("value").alias("line"), F.size("_tokens").alias("n"), request_id("value").alias("request"),
        compact_time(token_at("_tokens", 0)).alias("event_time"), token_at("_tokens", 1).alias("app_id"),
        token_at("_tokens", 4).alias("campaign"), token_at("_tokens", 6).alias("kind"), token_at("_tokens", 7).alias("device_id"))
    usable = (F.col("n") >= 12) & F.col("event_time").isNotNull() & F.col("kind").isin(devices.CLICK, devices.INSTALL)
    good, _ = split_rows(event, usable, f"{work}/events")
    fields = ["line", "app_id", "device_id", "campaign", "kind", "event_time"]
    once = (good.groupBy("request", F.when(F.col("request").isNull(), F.col("line")).alias("own_line"))
            .agg(F.min(F.struct(*fields)).alias("first")).select("first.*"))
    credited, _ = split_rows(devices.credit_latest_click(once), F.col("campaign").isNotNull(), f"{work}/credited")
    write_table(devices.campaign_installs(credited), f"{work}/report")
    return spark.read.parquet(f"{work}/report")


def app_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For each app, the ten apps whose audiences of devices are most like its own."""
    visits = line_fields(read_table(spark, folder, "click_log"), 0, 1, attr="device_id").select("app_id", "device_id")
    return devices.audience_overlap(visits.distinct().where("app_id <> '' AND device_id <> ''"))


def daily_batches_share_store(spark: SparkSession, folder: str) -> DataFrame:
    """Device-model shares from a store that took the wide log day by day, and its first day twice."""
    work = new_work_dir(spark, "daily-batches")
    staged = stores.stage_daily_counts(read_table(spark, folder, "wide_log"), f"{work}/staged")
    days = sorted(r.log_date for r in staged.where("log_date IS NOT NULL").select("log_date").distinct().collect())
    for day in [*days, *days[:1]]:
        stores.apply_daily_batch(f"{work}/store", str(day), staged.where(F.col("log_date") == day))
    return with_share(stores.running_counts(spark, f"{work}/store"), "app_id").select(
        "app_id", "attr", "clicks", "total", "share", "batches", "last_batch")


def late_click_share_revision(spark: SparkSession, folder: str) -> DataFrame:
    """Daily device-model shares as first published and after late clicks revised their days."""
    work = new_work_dir(spark, "late-clicks")
    first = first_deliveries(read_table(spark, folder, "app_clicks"))
    dated = first.select("click_id", "app_id", "device_model", calendar_date(first, "click_ts").alias("day"),
                         calendar_date(first, "received_ts").alias("received_day"))
    usable = F.col("app_id").isNotNull() & F.col("device_model").isNotNull()
    clicks, _ = split_rows(dated, usable, f"{work}/clicks")
    stores.publish_days(stores.day_shares(clicks.where("received_day <= day")), f"{work}/shares")
    stores.revise_late_days(clicks, f"{work}/shares")
    return stores.read_day_shares(spark, f"{work}/shares").select(
        "day", "app_id", "device_model", "clicks", "late_clicks", "first_share", "final_share")


def strict_wide_log_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The reports by device model and by OS version that every line of the wide log allows."""
    work, reports = new_work_dir(spark, "strict"), spark.createDataFrame([], "attr_index int, app_id string, json string")
    for index in (11, 35):
        try:
            jobs.run_direct_report(read_table(spark, folder, "wide_log"), f"{work}/{index}", jobs.LogParams(1, index), strict=True)
        except jobs.ShortLineError:
            continue  # that run published nothing
        report = read_report(spark, f"{work}/{index}")
        reports = reports.union(report.select(F.lit(index).alias("attr_index"), "app_id", "json"))
    return reports


def streaming_install_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Installs with the clicks of the seven days before them, matched by streams over the wide log."""
    work = new_work_dir(spark, "install-clicks")
    lines = read_line_stream(spark, f"{folder}/wide_log.parque[t]", fmt="parquet")
    installs.start_event_table(lines, f"{work}/events", f"{work}/events-progress").awaitTermination()
    events = spark.readStream.schema(installs.EVENTS).parquet(f"{work}/events")
    installs.start_install_clicks(events, f"{work}/matches", f"{work}/matches-progress").awaitTermination()
    return spark.read.schema(installs.install_clicks(events).schema).parquet(f"{work}/matches")


def _tab_fields(lines: DataFrame) -> DataFrame:
    return lines.select("value", F.split("value", "\t", -1).alias("f"))


def device_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's sessions in the wide log, ended by more than 30 quiet minutes."""
    fields = _tab_fields(read_table(spark, folder, "wide_log")).select(
        "value", compact_time(F.get("f", F.lit(0))).alias("event_time"), F.get("f", F.lit(1)).alias("app_id"),
        F.get("f", F.lit(7)).alias("device_id"))
    usable = F.col("event_time").isNotNull() & (F.col("device_id") != "")
    good, _ = split_rows(fields, usable, f"{new_work_dir(spark, 'sessions')}/events")
    line = F.unhex(F.sha2("value", 256)).alias("line")  # tells lines apart at a fraction of their size
    return devices.sessions(good.select("device_id", "event_time", "app_id", line).distinct())


def weekly_device_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per app and day, the devices of that day and of the week up to it, estimated from stored summaries."""
    clicks = read_table(spark, folder, "app_clicks").where("app_id IS NOT NULL AND device_id IS NOT NULL")
    small = F.translate("device_id", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("device_id")
    dated = clicks.select("app_id", small, calendar_date(clicks, "received_ts").alias("day"))
    return devices.reach_up_to(stores.store_daily_devices(dated, f"{new_work_dir(spark, 'reach')}/devices"))


def province_city_share_report(spark: SparkSession, folder: str) -> DataFrame:
    """Shares of clicks by province and city with subtotals, per app and over all apps."""
    fields = _tab_fields(read_table(spark, folder, "wide_log"))
    whole = F.size("f") == 43

    def field(index: int, name: str) -> Column:
        return F.when(whole, F.get("f", F.lit(index))).alias(name)

    counts = fields.groupBy(field(1, "app_id"), field(21, "province"), field(22, "city"),
                            F.when(~whole, F.col("value")).alias("line")).agg(F.count(F.lit(1)).alias("clicks"))
    good, _ = split_rows(counts, F.col("line").isNull(), f"{new_work_dir(spark, 'places')}/counts")
    sets = [columns for app in ([], ["app_id"]) for columns in (app, [*app, "province"], [*app, "province", "city"])]
    level = F.when(F.grouping("city") == 0, "city").when(F.grouping("province") == 0, "province").otherwise("total")
    totals = good.groupingSets([[F.col(c) for c in columns] for columns in sets], "app_id", "province", "city").agg(
        level.alias("level"), F.sum("clicks").alias("clicks"))
    total = F.max(F.when(F.col("level") == "total", F.col("clicks"))).over(Window.partitionBy("app_id"))  # a row per place
    return totals.select("app_id", "level", "province", "city", "clicks", (F.col("clicks") / total).alias("share"))


def model_share_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Per app and device model, its share in the app against its share over all apps."""
    shares = logshare.share_long(read_table(spark, folder, "click_log"), 0, 3)
    models = shares.groupBy("attr").agg(F.sum("clicks").alias("clicks")).withColumn("everything", F.lit(1))
    overall = with_share(models, "everything", share="overall_share").select("attr", "overall_share")
    return shares.join(overall, "attr").select(
        "app_id", "attr", "clicks", "share", "overall_share", (F.col("share") / F.col("overall_share")).alias("lift"))
