"""Installs matched with earlier clicks while both arrive.

Two chained streams.  The first cuts the arriving lines into fields and appends
them to a table, parted into good lines and quarantine.  The second joins the
clicks and installs of that table.  Each keeps its progress in a checkpoint, so a
restart neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickshare.operators.devices import CLICK, INSTALL
from clickshare.sources.wide import compact_time

LATEST = "72 hours"      # events that arrive later than this are quarantined
CREDITED = "7 days"      # how long after a click an install may follow
EVENTS = ("line string, kind string, app_id string, device_id string, request_id string, campaign string, "
          "event_time timestamp, good boolean")


def event_fields(lines: DataFrame) -> DataFrame:
    """``EVENTS`` of wide log lines: the fields of good lines, the text of all others."""
    fields = lines.select("value", F.split("value", "\t", -1).alias("f"))

    def field(index: int) -> Column:
        return F.get("f", F.lit(index))

    typed = fields.select("value", field(6).alias("kind"), field(1).alias("app_id"), field(7).alias("device_id"),
                          field(18).alias("request_id"), field(4).alias("campaign"),
                          compact_time(field(0)).alias("event_time"), compact_time(field(19)).alias("received"))
    good = F.coalesce(F.col("kind").isin(CLICK, INSTALL) & (F.col("device_id") != "")
                      & (F.col("event_time") <= F.col("received"))
                      & (F.col("event_time") >= F.col("received") - F.expr(f"INTERVAL {LATEST}")), F.lit(False))
    return typed.withColumn("good", good).select(
        F.when(~F.col("good"), F.col("value")).alias("line"), "kind", "app_id", "device_id", "request_id", "campaign",
        F.col("event_time").cast("timestamp").alias("event_time"), "good")


def _append(rows: DataFrame, table: str, checkpoint: str, available_now: bool, *parts: str) -> StreamingQuery:
    writer = (rows.writeStream.outputMode("append").format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).partitionBy(*parts))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_event_table(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the fields of arriving lines to ``table``; its part ``good=false`` is the quarantine."""
    return _append(event_fields(lines), table, checkpoint, available_now, "good")


def install_clicks(events: DataFrame) -> DataFrame:
    """Each install with each click of the same app and device up to ``CREDITED`` before it, whichever arrives first.

    ``events`` is a stream of ``EVENTS``.  Watermarks on both sides let Spark forget clicks and installs that
    nothing can match any more, and events sent again.
    """
    good = events.where("good")
    clicks = good.where(F.col("kind") == CLICK).select(
        "app_id", "device_id", F.col("request_id").alias("click_id"), F.col("event_time").alias("clicked"), "campaign")
    installs = good.where(F.col("kind") == INSTALL).select(
        F.col("app_id").alias("app"), F.col("device_id").alias("device"), F.col("request_id").alias("install_id"),
        F.col("event_time").alias("installed"))
    clicks = clicks.withWatermark("clicked", LATEST).dropDuplicates(clicks.columns)
    installs = installs.withWatermark("installed", LATEST).dropDuplicates(installs.columns)
    near = F.expr(f"app_id = app AND device_id = device AND installed >= clicked AND installed <= clicked + INTERVAL {CREDITED}")
    return clicks.join(installs, near).select(
        "app_id", "device_id", "install_id", F.col("installed").cast("timestamp_ntz").alias("install_time"),
        "click_id", F.col("clicked").cast("timestamp_ntz").alias("click_time"), "campaign")


def start_install_clicks(events: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the matches of :func:`install_clicks` to ``table`` as they are found."""
    return _append(install_clicks(events), table, checkpoint, available_now)
