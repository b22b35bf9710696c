"""Queries on devices, campaigns and days: against SQL over the tables, and with small made-up rows."""

import datetime as dt
import os

import pytest

from clickshare.operators import devices
from clickshare.plans import cli, device_queries, device_sql, jobs, stores
from clickshare.session import new_work_dir
from clickshare.sources.text import read_report, split_rows, write_lines
from clickshare.streaming import installs

from tests.conftest import bag, duck, lines_df
from tests.test_reference_sql import _bag

PAIRS = {
    "install_attribution_report": device_sql.INSTALL_ATTRIBUTION,
    "app_audience_overlap": device_sql.AUDIENCE_OVERLAP,
    "daily_batches_share_store": device_sql.DAILY_STORE,
    "late_click_share_revision": device_sql.LATE_CLICK_SHARES,
    "strict_wide_log_reports": device_sql.STRICT_REPORTS,
    "streaming_install_clicks": device_sql.INSTALL_CLICKS,
    "device_sessions": device_sql.DEVICE_SESSIONS,
    "province_city_share_report": device_sql.PLACE_SHARES,
    "model_share_lift": device_sql.MODEL_LIFT,
}


@pytest.mark.parametrize("tables_of", ["sf0.01", "odd"])
def test_queries_match_sql(spark, data_root, tables_of):
    folder = os.path.join(data_root, tables_of)
    con = duck(folder, ["wide_log", "click_log", "app_clicks"])
    bad = []
    for name, sql in PAIRS.items():
        got, want = _bag(getattr(device_queries, name)(spark, folder).collect()), _bag(con.execute(sql).fetchall())
        if got != want:
            bad.append((name, list((got - want).items())[:2], list((want - got).items())[:2]))
    assert not bad, bad


def test_reach_is_near_the_exact_number(spark, tables):
    exact = {r[:2]: r[2:] for r in duck(tables, ["app_clicks"]).execute(device_sql.EXACT_REACH).fetchall()}
    rows = {(r.app_id, r.day): (r.devices_1d, r.devices_7d) for r in device_queries.weekly_device_reach(spark, tables).collect()}
    assert rows.keys() == exact.keys()
    assert all(abs(a - b) <= max(2, 0.05 * b) for key in exact for a, b in zip(rows[key], exact[key]))


def at(minute, second=0):
    return dt.datetime(2026, 3, 1, 10, minute, second)


def test_installs_credit_the_latest_earlier_click(spark):
    events = [("a", "d", at(1), "1", "x", "l1"), ("a", "d", at(2), "1", "y", "l1"), ("a", "d", at(2), "1", "z", "l2"),
              ("a", "d", at(0), "2", "-", "l"), ("a", "d", at(2), "2", "-", "l"), ("a", "d", at(9), "2", "-", "l"),
              ("a", "other", at(5), "2", "-", "l"), ("b", "d", at(5), "2", "-", "l"), ("a", "d", at(1, 30), "2", "-", "l")]
    df = spark.createDataFrame(events, "app_id string, device_id string, event_time timestamp_ntz, kind string, campaign string, line string")
    credited = devices.credit_latest_click(df)
    report = devices.campaign_installs(credited.where("campaign IS NOT NULL"))
    assert bag(report.collect()) == bag([("a", "x", 1, 1, 1.0), ("a", "y", 1, 0, 0.0), ("a", "z", 1, 2, 2.0)])
    alone = credited.where("campaign IS NULL").select("app_id", "device_id", "events")
    assert bag(alone.collect()) == bag([("a", "d", 1), ("a", "other", 1), ("b", "d", 1)])


def test_overlap_of_a_device_in_many_apps(spark, monkeypatch):
    monkeypatch.setattr(devices, "APPS_AT_ONCE", 3)  # the hot device's apps span several parts
    visits = [(f"app{i}", "hot") for i in range(8)] + [("app0", "d1"), ("app1", "d1"), ("app1", "d1"), ("alone", "d2")]
    rows = devices.audience_overlap(spark.createDataFrame(visits, "app_id string, device_id string"), k=3).collect()
    assert [(r.other_app, r.shared, r.similarity) for r in sorted(rows, key=lambda r: r.rank) if r.app_id == "app0"] == [
        ("app1", 2, 1.0), ("app2", 1, 0.5), ("app3", 1, 0.5)]
    assert {r.app_id for r in rows} == {f"app{i}" for i in range(8)}


def test_pairs_of_a_device_in_many_apps_are_spread_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(devices, "PAIRS_PER_TASK", 10, raising=False)
    visits = spark.createDataFrame([(f"app{i}", "hot") for i in range(50)], "app_id string, device_id string")
    plan = devices.audience_overlap(visits)._jdf.queryExecution().optimizedPlan().toString()
    dealt = [line for line in plan.splitlines() if "RepartitionByExpression" in line]
    assert len(dealt) == 3 and all(line.endswith(", 123") for line in dealt)  # 1,225 pairs


def test_sessions_end_after_the_quiet_time(spark):
    events = [("d", at(0), "a"), ("d", at(30), "b"), ("d", at(30), "b"), ("d", at(30) + dt.timedelta(minutes=30, seconds=1), "a")]
    rows = devices.sessions(spark.createDataFrame(events, "device_id string, event_time timestamp_ntz, app_id string")).collect()
    assert sorted((r.session_start, r.events, r.apps) for r in rows) == [(at(0), 3, 2), (at(30) + dt.timedelta(minutes=30, seconds=1), 1, 1)]


def test_a_batch_counts_once_and_an_unfinished_one_not_at_all(spark):
    store = new_work_dir(spark, "store-test")
    first, second = (spark.createDataFrame(rows, "app_id string, attr string, clicks long") for rows in (
        [("a", "x", 2), ("a", "y", 1)], [("a", "x", 5)]))
    assert stores.running_counts(spark, store).count() == 0
    assert stores.apply_daily_batch(store, "2026-03-02", second)
    assert stores.apply_daily_batch(store, "2026-03-01", first)
    assert not stores.apply_daily_batch(store, "2026-03-02", second)
    # a batch whose write stopped half-way: data without the completion marker
    first.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store}/batch=2026-03-03")
    two, three = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    assert bag(stores.running_counts(spark, store).collect()) == bag([("a", "x", 7, 2, two), ("a", "y", 1, 1, dt.date(2026, 3, 1))])
    assert bag(stores.running_counts(spark, store, "2026-03-01").select("attr", "clicks").collect()) == bag([("x", 2), ("y", 1)])
    assert stores.apply_daily_batch(store, "2026-03-03", first)
    assert bag(stores.running_counts(spark, store).collect()) == bag([("a", "x", 9, 3, three), ("a", "y", 2, 2, three)])


def test_late_clicks_rewrite_their_days_only(spark):
    one, two = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    clicks = spark.createDataFrame([(one, one, "a", "x"), (one, two, "a", "y"), (two, two, "a", "x"), (one, two, "late", "z")],
                                   "day date, received_day date, app_id string, device_model string")
    table = new_work_dir(spark, "days-test")
    stores.publish_days(stores.day_shares(clicks.where("received_day <= day")), table)
    files = lambda: {f for f in stores.read_day_shares(spark, table).where("day = '2026-03-02'").inputFiles() if "03-02" in f}
    before = files()
    stores.revise_late_days(clicks, table)
    assert files() == before
    assert bag(stores.read_day_shares(spark, table).collect()) == bag([
        ("a", "x", 1, 0, 1.0, 0.5, one), ("a", "y", 1, 1, 0.0, 0.5, one), ("late", "z", 1, 1, None, 1.0, one), ("a", "x", 1, 0, 1.0, 1.0, two)])


def test_device_summaries_read_new_days_only(spark):
    store, day = new_work_dir(spark, "reach-test"), dt.date(2026, 3, 1)
    rows = [("a", f"d{i}", day + dt.timedelta(days=i // 2)) for i in range(6)]
    clicks = spark.createDataFrame(rows, "app_id string, device_id string, day date")
    stores.store_daily_devices(clicks.where("day < '2026-03-03'"), store)
    changed = clicks.where("day >= '2026-03-03'").union(spark.createDataFrame([("a", "not read again", day)], clicks.schema))
    reach = devices.reach_up_to(stores.store_daily_devices(changed, store), days=2)
    assert bag(reach.collect()) == bag([("a", day, 2, 2), ("a", day + dt.timedelta(days=1), 2, 4), ("a", day + dt.timedelta(days=2), 2, 4)])


def test_a_strict_run_publishes_all_or_nothing(spark):
    out = new_work_dir(spark, "strict-test")
    good, bad = lines_df(spark, ["a d r m", "a d r n"]), lines_df(spark, ["a d r other", "x"])
    jobs.run_direct_report(good, out, strict=True)
    with pytest.raises(jobs.ShortLineError, match="1 log lines"):
        jobs.run_direct_report(bad, out, strict=True)
    assert [r.json for r in read_report(spark, out).collect()] == ['{"a":{"m":"0.5","n":"0.5"}}']  # the earlier report stays
    log = new_work_dir(spark, "strict-log")
    write_lines(bad, log)
    with pytest.raises(jobs.ShortLineError):
        cli.main(["direct-report", "--strict", "--log", log, "--out", out], spark)


def test_split_rows_sets_aside_what_does_not_meet_the_condition(spark):
    rows = spark.createDataFrame([(1, "a"), (None, "b"), (0, "c")], "n int, t string")
    good, rest = split_rows(rows, rows.n > 0, new_work_dir(spark, "split-test"))
    assert bag(good.collect()) == bag([(1, "a")]) and bag(rest.collect()) == bag([(None, "b"), (0, "c")])
    good, rest = split_rows(rows.where("false"), rows.n > 0, new_work_dir(spark, "split-test"))
    assert good.count() == rest.count() == 0


def wide_line(kind, request, event, received, device="d"):
    """A made-up wide log line."""
    fields = [""] * 43
    fields[0], fields[1], fields[4], fields[6], fields[7], fields[18], fields[19] = event, "app", "camp", kind, device, request, received
    return "\t".join(fields)


def test_installs_match_clicks_across_restarts(spark):
    """Clicks and installs arrive in separate runs of the streams, in either order, some of them twice."""
    work = new_work_dir(spark, "match-test")
    arrivals = [
        [wide_line("1", "c1", "20260301100000", "20260301100001"), wide_line("2", "i2", "20260301120000", "20260301120001")],
        [wide_line("2", "i1", "20260302100000", "20260302100001"), wide_line("1", "c1", "20260301100000", "20260301100009")],
        [wide_line("1", "late", "20260301110000", "20260302110000"), wide_line("1", "after", "20260303110000", "20260303110000")],
        [wide_line("1", "too late", "20260301110000", "20260306110000"), "short line", wide_line("1", "c", "20260301110000", "20260301110000", "")]]
    for lines in arrivals:
        write = lines_df(spark, lines).coalesce(1).write.mode("append")
        write.text(f"{work}/log")
        installs.start_event_table(spark.readStream.text(f"{work}/log"), f"{work}/events", f"{work}/p1").awaitTermination()
        events = spark.readStream.schema(installs.EVENTS).parquet(f"{work}/events")
        installs.start_install_clicks(events, f"{work}/matches", f"{work}/p2").awaitTermination()
    found = spark.read.parquet(f"{work}/matches").select("install_id", "click_id").collect()
    assert bag(found) == bag([("i1", "c1"), ("i2", "c1"), ("i1", "late"), ("i2", "late")])
    assert spark.read.parquet(f"{work}/events").where("NOT good AND line IS NOT NULL").count() == 3
