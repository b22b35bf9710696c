"""Estimates against exact answers over the same tables."""

import math

from clickshare.operators import approx
from clickshare.plans import catalog, logshare


def test_distinct_devices_within_bound(spark, tables):
    exact = {r.app_id: (r.devices, r.clicks) for r in catalog.distinct_devices_per_app(spark, tables).collect()}
    est = {r.app_id: (r.devices_est, r.clicks) for r in catalog.approx_distinct_devices_per_app(spark, tables).collect()}
    assert exact.keys() == est.keys()
    for app, (devices, clicks) in exact.items():
        guess, clicks_est = est[app]
        assert clicks_est == clicks
        assert guess >= 1 and abs(guess - devices) <= max(0.05 * devices, 2), app


def test_heavy_attributes_bounds(spark, tables):
    true = {(r.app_id, r.attr): r.share for r in catalog.share_long_table(spark, tables).collect()}
    got = {(r.app_id, r.attr): r.est_share for r in catalog.approx_heavy_attributes(spark, tables).collect()}
    for pair, share in true.items():
        if share >= 0.05:
            assert pair in got
        if share < 0.04:
            assert pair not in got
    for pair, est in got.items():
        assert abs(est - true[pair]) <= max(0.01, 0.2 * true[pair])


def test_quantiles_ranks(spark, tables):
    totals = sorted(r.total for r in logshare.app_totals(spark.read.parquet(f"{tables}/click_log.parquet")).collect())
    n = len(totals)
    got = {r.q: r.value for r in catalog.approx_app_total_quantiles(spark, tables).collect()}
    assert got[1.0] == totals[-1]
    for q in (0.5, 0.9, 0.99):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(totals) if v == got[q]]
        assert any(abs(rank - target) <= max(1, 0.01 * n) for rank in ranks)


def test_sample_keeps_about_one_percent_and_shares_sum_to_one(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = catalog.sampled_share_estimate(spark, folder).collect()
    kept = sum(r.sample_lines for r in rows)
    good = logshare.good_fields(spark.read.parquet(f"{folder}/click_log.parquet")).count()
    # binomial(good, 0.01): 6 standard deviations either way
    sd = math.sqrt(good * 0.01 * 0.99)
    assert abs(kept - 0.01 * good) <= 6 * sd
    sums = {}
    for r in rows:
        sums[r.app_id] = sums.get(r.app_id, 0.0) + r.est_share
    assert all(abs(s - 1.0) <= 1e-9 for s in sums.values())


def test_sampled_shares_of_a_big_app_are_close(spark, data_root):
    # held-out check on a large made-up log: 300,000 lines of one app, two models at 30% / 70%
    lines = spark.range(300000).selectExpr(
        "concat('app d r ', CASE WHEN id % 10 < 3 THEN 'M1' ELSE 'M2' END) AS value")
    est = {r.attr: r.est_share for r in approx.sampled_shares(lines, 0.01, seed=3).collect()}
    assert abs(est["M1"] - 0.3) <= 0.01 and abs(est["M2"] - 0.7) <= 0.01


def test_clusters_cover_every_app(spark, tables):
    rows = catalog.app_device_mix_clusters(spark, tables).collect()
    apps = {r.app_id for r in catalog.share_long_table(spark, tables).select("app_id").collect()}
    assert {r.app_id for r in rows} == apps
    assert len({r.cluster for r in rows}) >= 2
