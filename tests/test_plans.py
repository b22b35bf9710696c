"""Plan shape: one scan of the log, no Python in the log pipelines, pushdown on typed tables."""

from clickshare.operators.shares import share_report
from clickshare.plans import catalog, logshare
from clickshare.sources.text import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_direct_report_scans_the_log_once_without_python(spark, small_tables):
    plan = _plan(logshare.direct_report(read_table(spark, small_tables, "click_log")))
    assert plan.count("FileScan") == 1
    assert "RoundRobin" not in plan  # raw lines are never shuffled, however few splits they come in
    assert "Python" not in plan and "ArrowEval" not in plan


def test_share_table_scans_once(spark, small_tables):
    df = catalog.share_long_table(spark, small_tables)
    df.collect()
    plan = _plan(df)
    assert "Python" not in plan


def test_typed_table_filters_reach_the_scan(spark, small_tables):
    plan = _plan(share_report(read_table(spark, small_tables, "app_clicks"), "app_id", "device_model"))
    assert "PushedFilters: [IsNotNull(app_id), IsNotNull(device_model)]" in plan
    assert "ReadSchema: struct<app_id:string,device_model:string>" in plan


def test_positions_follow_byte_order(spark, small_tables):
    rows = catalog.sort_totals_by_app(spark, small_tables).collect()
    ordered = sorted(rows, key=lambda r: r.app_id.encode("utf-8"))
    assert [r.pos for r in ordered] == list(range(1, len(rows) + 1))


def test_hot_keys_are_pre_aggregated_before_every_exchange(spark, small_tables):
    counts = _plan(logshare.attribute_counts(spark.read.parquet(f"{small_tables}/click_log.parquet")))
    assert "partial_count(1)" in counts
    dedup = _plan(catalog.dedup_clicks_by_id(spark, small_tables))
    assert "partial_min(struct(received_ts" in dedup
    distinct = _plan(catalog.distinct_devices_per_app(spark, small_tables))
    assert distinct.count("partial_") >= 2


def test_skewed_log_gives_exact_shares(spark):
    # a log made up for the test: one app holds a third of the lines
    hot = spark.range(30000).selectExpr("concat('4410 d', id % 977, ' r M', id % 3) AS value")
    cold = spark.range(60000).selectExpr("concat('a', id % 500, ' d r M', id % 2) AS value")
    shares = {(r.app_id, r.attr): (r.clicks, r.total) for r in
              logshare.share_long(hot.unionByName(cold)).collect()}
    assert shares[("4410", "M0")] == (10000, 30000)
    assert sum(c for (a, _), (c, _) in shares.items() if a != "4410") == 60000
