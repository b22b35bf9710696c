"""Streaming jobs: results after several batches and a restart equal the batch results."""

import os
import tempfile

from pyspark.sql import functions as F

from clickshare.plans import logshare
from clickshare.sources.clicks import first_deliveries
from clickshare.streaming import jobs as streams

from tests.conftest import bag


def _write_text(path, lines):
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")


def test_counts_and_report_survive_a_restart(spark, small_tables):
    log = spark.read.parquet(f"{small_tables}/click_log.parquet")
    lines = [r.value for r in log.collect()]
    # text files cannot hold a line break inside a line; such lines are not in this log
    assert all("\n" not in x and "\r" not in x for x in lines)
    work = tempfile.mkdtemp(prefix="stream-test-")
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    third = len(lines) // 3
    _write_text(os.path.join(incoming, "part-1.txt"), lines[:third])
    _write_text(os.path.join(incoming, "part-2.txt"), lines[third:2 * third])

    def run():
        stream = streams.read_line_stream(spark, incoming, max_files_per_trigger=1)
        streams.start_attribute_counts(stream, f"{work}/counts", f"{work}/ckpt-counts").awaitTermination()
        stream = streams.read_line_stream(spark, incoming, max_files_per_trigger=1)
        streams.start_share_report(stream, f"{work}/report", f"{work}/ckpt-report").awaitTermination()

    run()
    _write_text(os.path.join(incoming, "part-3.txt"), lines[2 * third:])
    run()  # restart on the same checkpoints: only the new file is read
    text_log = spark.read.text(incoming)
    expected_counts = bag(logshare.attribute_counts(text_log).collect())
    current = streams.current_counts(spark, f"{work}/counts", ["app_id", "attr"], "clicks")
    assert bag(current.collect()) == expected_counts
    assert bag(logshare.attribute_counts(log).collect()) == expected_counts
    expected_report = bag(logshare.direct_report(log).collect())
    assert bag(streams.current_reports(spark, f"{work}/report").collect()) == expected_report


def test_report_stream_rewrites_only_apps_with_new_clicks(spark):
    work = tempfile.mkdtemp(prefix="report-test-")
    incoming, table = f"{work}/incoming", f"{work}/report"
    os.makedirs(incoming)
    assert streams.current_reports(spark, table).count() == 0
    batches = [["a x y m1", "b x y m1", "short"], ["a x y m2"]]  # made-up log lines
    for number, lines in enumerate(batches):
        _write_text(os.path.join(incoming, f"part-{number}.txt"), lines)
        streams.start_share_report(streams.read_line_stream(spark, incoming), table, f"{work}/ckpt").awaitTermination()
    written = {(r.epoch, r.app_id) for r in spark.read.parquet(table).select("epoch", "app_id").collect()}
    assert written == {(0, "a"), (0, "b"), (1, "a")}
    assert {tuple(r) for r in streams.current_reports(spark, table).collect()} == {
        ("a", '{"a":{"m1":"0.5","m2":"0.5"}}'), ("b", '{"b":{"m1":"1.0"}}')}


def test_dedup_stream_emits_each_click_once(spark):
    work = tempfile.mkdtemp(prefix="dedup-test-")
    schema = "click_id long, received_ts timestamp_ntz, app_id string"
    batches = [
        [(1, "2026-03-01 00:00:01", "a"), (2, "2026-03-01 00:00:02", "b"), (1, "2026-03-01 00:00:03", "a")],
        [(2, "2026-03-01 01:00:00", "b"), (3, "2026-03-01 01:00:01", "c")],
        [(1, "2026-03-01 05:00:00", "a"), (3, "2026-03-01 05:00:01", "c"), (4, "2026-03-01 05:00:02", None)],
    ]
    incoming = f"{work}/incoming"
    table, ckpt = f"{work}/table", f"{work}/ckpt"
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "click_id long, received_ts string, app_id string").select(
            "click_id", F.col("received_ts").cast("timestamp_ntz").alias("received_ts"), "app_id")
        df.coalesce(1).write.mode("append").parquet(incoming)
        stream = streams.read_table_stream(spark, incoming, schema)
        streams.start_first_deliveries(stream, table, ckpt).awaitTermination()
    got = sorted((r.click_id, str(r.received_ts)) for r in streams.read_appended(spark, table).collect())
    assert got == [(1, "2026-03-01 00:00:01"), (2, "2026-03-01 00:00:02"), (3, "2026-03-01 01:00:01"),
                   (4, "2026-03-01 05:00:02")]
    everything = spark.read.parquet(incoming)
    assert bag(streams.read_appended(spark, table).collect()) == bag(first_deliveries(everything).collect())


def test_hourly_watermark_drops_rows_later_than_the_allowance(spark):
    work = tempfile.mkdtemp(prefix="hourly-test-")
    schema = "click_id long, click_ts timestamp_ntz, app_id string"
    batches = [
        [(1, "2026-03-01 10:05:00", "a"), (2, "2026-03-01 10:55:00", "a")],
        [(3, "2026-03-01 13:10:00", "a")],          # watermark moves to 11:10
        [(4, "2026-03-01 10:30:00", "a"), (5, "2026-03-01 12:30:00", "a")],   # 10:30 is too late
        [(6, "2026-03-01 16:00:00", "a")],          # closes 12:00 and 13:00
    ]
    incoming = f"{work}/incoming"
    for rows in batches:
        df = spark.createDataFrame(rows, "click_id long, click_ts string, app_id string").select(
            "click_id", F.col("click_ts").cast("timestamp_ntz").alias("click_ts"), "app_id")
        df.coalesce(1).write.mode("append").parquet(incoming)
        stream = streams.read_table_stream(spark, incoming, schema, max_files_per_trigger=1)
        streams.start_hourly_clicks(stream, f"{work}/table", f"{work}/ckpt").awaitTermination()
    got = sorted((str(r.hour), r.clicks) for r in spark.read.parquet(f"{work}/table").collect())
    assert got == [("2026-03-01 10:00:00", 2), ("2026-03-01 12:00:00", 1), ("2026-03-01 13:00:00", 1)]


def _drop_last_commit(checkpoint):
    folder = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(folder) if name.isdigit())
    # the commit record and its local checksum file, as if the write never happened
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(folder, name)):
            os.remove(os.path.join(folder, name))
    return last


def test_replayed_batches_are_written_once(spark, small_tables):
    log = spark.read.parquet(f"{small_tables}/click_log.parquet")
    lines = [r.value for r in log.collect()]
    work = tempfile.mkdtemp(prefix="replay-test-")
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    half = len(lines) // 2
    _write_text(os.path.join(incoming, "part-1.txt"), lines[:half])
    _write_text(os.path.join(incoming, "part-2.txt"), lines[half:])

    def run():
        stream = streams.read_line_stream(spark, incoming, max_files_per_trigger=1)
        streams.start_attribute_counts(stream, f"{work}/counts", f"{work}/ckpt").awaitTermination()

    run()
    # pretend the process died after writing the last batch but before recording it as done
    replayed = _drop_last_commit(f"{work}/ckpt")
    run()
    assert os.path.exists(os.path.join(work, "ckpt", "commits", str(replayed)))
    current = streams.current_counts(spark, f"{work}/counts", ["app_id", "attr"], "clicks")
    assert bag(current.collect()) == bag(logshare.attribute_counts(spark.read.text(incoming)).collect())


def test_replayed_dedup_batch_emits_nothing_twice(spark):
    work = tempfile.mkdtemp(prefix="dedup-replay-")
    schema = "click_id long, received_ts timestamp_ntz, app_id string"
    incoming, table, ckpt = f"{work}/incoming", f"{work}/table", f"{work}/ckpt"
    for rows in ([(1, "2026-03-01 00:00:01", "a"), (2, "2026-03-01 00:00:02", "b")],
                 [(2, "2026-03-01 02:00:00", "b"), (3, "2026-03-01 02:00:01", "c")]):
        df = spark.createDataFrame(rows, "click_id long, received_ts string, app_id string").select(
            "click_id", F.col("received_ts").cast("timestamp_ntz").alias("received_ts"), "app_id")
        df.coalesce(1).write.mode("append").parquet(incoming)
    stream = streams.read_table_stream(spark, incoming, schema, max_files_per_trigger=1)
    streams.start_first_deliveries(stream, table, ckpt).awaitTermination()
    # the last batch is run again after a simulated crash before its commit was recorded
    _drop_last_commit(ckpt)
    stream = streams.read_table_stream(spark, incoming, schema, max_files_per_trigger=1)
    streams.start_first_deliveries(stream, table, ckpt).awaitTermination()
    got = sorted((r.click_id, str(r.received_ts)) for r in streams.read_appended(spark, table).collect())
    assert got == [(1, "2026-03-01 00:00:01"), (2, "2026-03-01 00:00:02"), (3, "2026-03-01 02:00:01")]
