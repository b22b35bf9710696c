"""Day-over-day share changes and shares of distinct requests, on made-up rows."""

from datetime import date

import pytest

from clickshare.operators.changes import share_change_by_day
from clickshare.plans import catalog
from tests.conftest import bag


def test_changes_of_a_known_table(spark):
    days = [date(2026, 3, d) for d in range(1, 6)]
    rows = [("a", "x", days[0]), ("a", "y", days[0]), ("a", "x", days[1]), ("a", "x", days[3])]
    got = share_change_by_day(spark.createDataFrame(rows, "app string, model string, day date"), "app", "model", "day")
    assert bag(got.collect()) == bag([
        ("a", "x", days[0], 1, 0.5, None, None), ("a", "y", days[0], 1, 0.5, None, None),
        ("a", "x", days[1], 1, 1.0, 0.5, 0.5), ("a", "y", days[1], 0, 0.0, 0.5, -0.5),
        ("a", "x", days[3], 1, 1.0, None, None)])


def test_changes_of_an_app_and_day_sum_to_zero(spark, small_tables):
    rows = catalog.share_change_by_day(spark, small_tables).groupBy("app_id", "day").agg({"change": "sum"}).collect()
    assert rows and all(r[2] is None or r[2] == pytest.approx(0, abs=1e-9) for r in rows)
