"""Streaming counts, share report, click de-duplication and hourly windows.

Every sink writes micro-batch ``N`` to its own folder ``<table>/epoch=<N>``;
a replayed batch rewrites the same folder with the same rows, so output is
exactly once.  Each batch writes only what it changed.  Counts only grow, so
the current count of a key is the largest value written for it.  The current
share report of an app is the one of its newest batch.  Old folders are left
for the table's retention policy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickshare.operators.logs import line_fields, short_lines
from clickshare.operators.shares import report_from_counts
from clickshare.sources.text import complete_subfolders

BATCH_PREFIX = "epoch="


def read_line_stream(spark: SparkSession, folder: str, glob: str | None = None,
                     fmt: str = "text", max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the files arriving in ``folder`` as a stream with one ``value`` column.

    ``fmt='text'`` reads raw text files; ``fmt='parquet'`` reads Parquet files
    holding a ``value`` column (a log already landed as a table).
    """
    reader = spark.readStream.schema("value string")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.format(fmt).load(folder)


def read_table_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the Parquet files arriving in ``folder`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def attribute_count_stream(lines: DataFrame, key_index: int = 0, attr_index: int = 3) -> DataFrame:
    """Running clicks per (app, attribute) over good lines of a line stream.

    Short lines fall into groups with a NULL token and are dropped from the
    result; the state holds one row per observed pair.
    """
    fields = line_fields(lines, key_index, attr_index)
    good = F.col("app_id").isNotNull() & F.col("attr").isNotNull()
    return (fields.groupBy("app_id", "attr")
            .agg(F.count(F.lit(1)).alias("clicks"), F.max(good).alias("_good")))


def _good_counts(batch: DataFrame) -> DataFrame:
    return batch.filter(F.col("_good")).drop("_good")


def start_changes(result: DataFrame, table: str, checkpoint: str,
                  shape: Callable[[DataFrame], DataFrame] = lambda df: df,
                  available_now: bool = True, mode: str = "update") -> StreamingQuery:
    """Run a streaming aggregation, writing what ``shape`` makes of each batch to ``epoch=N``.

    A batch holds the changed rows, or with ``mode='complete'`` all of them.
    """
    def publish(batch: DataFrame, epoch: int) -> None:
        shape(batch).write.mode("overwrite").parquet(f"{table.rstrip('/')}/{BATCH_PREFIX}{epoch:012d}")

    writer = (result.writeStream.outputMode(mode).foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_counts(spark: SparkSession, table: str, keys, value: str) -> DataFrame:
    """The current count of every key written by an update-mode counting stream.

    Counts only grow, so the latest value of a key is its largest; one
    aggregation with partial aggregation, no ordering by batch needed.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    changes = spark.read.parquet(table).drop("epoch")
    return changes.groupBy(*keys).agg(F.max(value).alias(value))


def start_attribute_counts(lines: DataFrame, table: str, checkpoint: str, key_index: int = 0,
                           attr_index: int = 3, available_now: bool = True) -> StreamingQuery:
    """Keep ``(app_id, attr, clicks)`` current in ``table`` as lines arrive (read with :func:`current_counts`)."""
    return start_changes(attribute_count_stream(lines, key_index, attr_index), table, checkpoint,
                         _good_counts, available_now)


def start_line_quarantine(lines: DataFrame, table: str, checkpoint: str, min_tokens: int = 4,
                          available_now: bool = True) -> StreamingQuery:
    """Append the streamed lines with fewer than ``min_tokens`` tokens, with their count, to ``table``.

    A stateless companion of the counting streams (its own checkpoint), so
    quarantined lines are kept exactly once as well.
    """
    short = short_lines(lines, min_tokens)
    writer = (short.writeStream.outputMode("append").format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_share_report(lines: DataFrame, table: str, checkpoint: str, key_index: int = 0,
                       attr_index: int = 3, available_now: bool = True) -> StreamingQuery:
    """Keep the per-app JSON share report current in ``table`` as lines arrive (read with :func:`current_reports`).

    A report needs every pair of its app, so each batch sees all counts.  It
    writes the reports of the apps that had clicks in it and no others.
    """
    stamped = line_fields(lines, key_index, attr_index).withColumn("_seen", F.current_timestamp())
    good = F.col("app_id").isNotNull() & F.col("attr").isNotNull()
    counts = (stamped.groupBy("app_id", "attr")
              .agg(F.count(F.lit(1)).alias("clicks"), F.max(good).alias("_good"), F.max("_seen").alias("_seen"))
              .withColumn("_batch", F.current_timestamp()))

    def shape(batch: DataFrame) -> DataFrame:
        newest = F.max("_seen").over(W.partitionBy("app_id"))
        changed = _good_counts(batch).withColumn("_newest", newest).where("_newest = _batch")
        return report_from_counts(changed)

    return start_changes(counts, table, checkpoint, shape, available_now, mode="complete")


def current_reports(spark: SparkSession, table: str) -> DataFrame:
    """The newest report of every app, ``(app_id, json)``; no rows if no batch has finished yet."""
    if not complete_subfolders(spark, table, BATCH_PREFIX):
        return spark.createDataFrame([], "app_id string, json string")
    return spark.read.parquet(table).groupBy("app_id").agg(F.max_by("json", "epoch").alias("json"))


def start_event_type_counts(events: DataFrame, table: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Keep running events per (user_id, event_type) current in ``table`` (read with :func:`current_counts`)."""
    kept = events.filter(F.col("user_id").isNotNull() & F.col("event_type").isNotNull())
    counts = kept.groupBy("user_id", "event_type").agg(F.count(F.lit(1)).alias("events"))
    return start_changes(counts, table, checkpoint, available_now=available_now)


def first_delivery_state(clicks: DataFrame, key: str = "click_id", order: str = "received_ts") -> DataFrame:
    """Per click id, kept in the state store: its earliest row, when it was first
    seen and the micro-batch being processed.

    ``current_timestamp()`` is the micro-batch time in a stream (recorded in
    the offset log, so a replayed batch gets the same time).  A key whose
    first-seen time equals the current batch time appeared for the first time
    in this batch.  The earliest row is the minimum of the whole row ordered
    by delivery time, so copies inside one batch resolve to the first delivery.
    """
    others = [c for c in clicks.columns if c not in (key, order)]
    seen = clicks.withColumn("_seen", F.current_timestamp())
    return seen.groupBy(key).agg(F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_row"),
                                 F.min("_seen").alias("_first_seen"), F.max("_seen").alias("_batch"))


def start_first_deliveries(clicks: DataFrame, table: str, checkpoint: str, key: str = "click_id",
                           order: str = "received_ts", available_now: bool = True) -> StreamingQuery:
    """Append each click id once, with its earliest delivery, to the Parquet ``table``.

    The state store remembers every id (however late a re-delivery comes, it
    is recognised); each micro-batch writes only the ids first seen in it, to
    its own folder ``epoch=N``, replaced if the batch is replayed, so a
    restart never emits an id twice.  Nothing of the table is read back.
    """
    columns = clicks.columns

    def publish(batch: DataFrame, epoch: int) -> None:
        new = batch.filter(F.col("_first_seen") == F.col("_batch"))
        rows = new.select(*[F.col(key) if c == key else F.col("_row").getField(c).alias(c) for c in columns])
        rows.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{BATCH_PREFIX}{epoch:012d}")

    state = first_delivery_state(clicks, key, order)
    writer = (state.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_appended(spark: SparkSession, table: str) -> DataFrame:
    """All rows appended by :func:`start_first_deliveries`, without the batch folder column."""
    return spark.read.parquet(table).drop("epoch")


def hourly_clicks(clicks: DataFrame, lateness: str = "2 hours", event_time: str = "click_ts",
                  key: str = "app_id") -> DataFrame:
    """Clicks per app and event hour; an hour closes once the watermark passes its end.

    Rows later than the lateness allowance behind the newest event time seen
    are dropped; each closed hour is emitted once (append mode).  Watermarks
    need an instant, so a wall-clock (``timestamp_ntz``) event time is read in
    the session time zone and the hour is given back as wall clock; with the
    session in UTC the two agree exactly.
    """
    kept = (clicks.filter(F.col(key).isNotNull())
            .withColumn("_event", F.col(event_time).cast("timestamp"))
            .withWatermark("_event", lateness))
    hours = kept.groupBy(key, F.window("_event", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("clicks"))
    return hours.select(key, F.col("w.start").cast("timestamp_ntz").alias("hour"), "clicks")


def start_hourly_clicks(clicks: DataFrame, table: str, checkpoint: str, lateness: str = "2 hours",
                        available_now: bool = True) -> StreamingQuery:
    """Append closed hours of :func:`hourly_clicks` to the Parquet ``table``."""
    writer = (hourly_clicks(clicks, lateness).writeStream.outputMode("append").format("parquet")
              .option("path", table).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
