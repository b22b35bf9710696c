import json
import math

from clickshare.plans import catalog, logshare
from clickshare.plans import reference_sql as ref

from tests.conftest import bag, duck, lines_df

# A small log, made up for the test; the third line repeats the second.
GOLDEN_LOG = [
    "101 d01 110000000 Tab3,4 6.0.1 1 1",
    "101 d02 110000000 Tab3,4 7.1.2 1 1",
    "101 d02 110000000 Tab3,4 7.1.2 1 1",
    "101 d03 120000000 Phone5,2 7.1.2 0 1",
    "20 d04 120000000 Phone5,2 8.0 1 0",
    "20 d05 130000000 Tab2,1 8.0 1 1",
    "20 d06 130000000 Tab2,1 6.0.1 0 0",
    "9 d07 110000000 Tab3,4 8.0 1 1",
]


def report(spark, lines, attr_index):
    rows = logshare.direct_report(lines_df(spark, lines), 0, attr_index).collect()
    return {r.app_id: r.json for r in rows}


def test_golden_device_model_report(spark):
    assert report(spark, GOLDEN_LOG, 3) == {
        "101": '{"101":{"Phone5,2":"0.25","Tab3,4":"0.75"}}',
        "20": '{"20":{"Phone5,2":"0.3333333333333333","Tab2,1":"0.6666666666666666"}}',
        "9": '{"9":{"Tab3,4":"1.0"}}',
    }


def test_golden_other_indexes(spark):
    assert report(spark, GOLDEN_LOG, 4)["101"] == '{"101":{"6.0.1":"0.25","7.1.2":"0.75"}}'
    assert report(spark, GOLDEN_LOG, 5)["101"] == '{"101":{"0":"0.25","1":"0.75"}}'
    assert report(spark, GOLDEN_LOG, 0)["101"] == '{"101":{"101":"1.0"}}'


def test_short_lines_count_nowhere_and_escaping(spark):
    lines = GOLDEN_LOG + ["101 d09", "", "   ", 'q a b Say"hi\\ x', 'q a b café/x']
    got = report(spark, lines, 3)
    assert got["101"] == '{"101":{"Phone5,2":"0.25","Tab3,4":"0.75"}}'
    assert got["q"] == '{"q":{"Say\\"hi\\\\":"0.5","café/x":"0.5"}}'
    assert "" not in got


def test_scientific_share_text(spark):
    lines = ["a x y m1"] + ["a x y m2"] * 1999
    assert report(spark, lines, 3)["a"] == '{"a":{"m1":"5.0E-4","m2":"0.9995"}}'


def test_laws_on_the_tables(spark, tables):
    rows = catalog.share_long_table(spark, tables).collect()
    by_app = {}
    for r in rows:
        by_app.setdefault(r.app_id, []).append(r)
    for app, rs in by_app.items():
        assert sum(r.clicks for r in rs) == rs[0].total
        assert math.isclose(sum(r.share for r in rs), 1.0, abs_tol=1e-9)
        assert all(0 < r.share <= 1 for r in rs)


def test_doubling_the_log_changes_nothing(spark, small_tables):
    log = spark.read.parquet(f"{small_tables}/click_log.parquet")
    once = bag(logshare.direct_report(log).collect())
    twice = bag(logshare.direct_report(log.unionAll(log)).collect())
    assert once == twice


def test_report_parses_back_to_the_share_table(spark, tables):
    shares = {(r.app_id, r.attr): r.share for r in catalog.share_long_table(spark, tables).collect()}
    for r in catalog.direct_share_report(spark, tables).collect():
        doc = json.loads(r.json)
        assert list(doc) == [r.app_id]
        inner = doc[r.app_id]
        assert list(inner) == sorted(inner, key=lambda s: [ord(c) for c in s])
        for attr, text in inner.items():
            assert float(text) == shares[(r.app_id, attr)]


def test_queries_match_reference_sql(spark, tables):
    con = duck(tables, ["click_log", "events"])
    pairs = {
        catalog.tokenize_log: ref.LOG_TOKENS,
        catalog.select_log_fields: ref.LOG_APP_AND_MODEL,
        catalog.quarantine_bad_lines: ref.LOG_LINES_WITHOUT_MODEL,
        catalog.filter_digit_values: ref.LOG_DIGIT_TOKENS,
        catalog.filter_marked_lines: ref.LOG_LINES_WITH_SEMICOLON,
        catalog.share_long_table: ref.DEVICE_MODEL_SHARES,
        catalog.format_share_text: ref.DEVICE_MODEL_SHARE_TEXT,
        catalog.direct_share_report: ref.DEVICE_MODEL_REPORT,
        catalog.os_version_share_report: ref.OS_VERSION_REPORT,
        catalog.events_type_share_report: ref.EVENT_TYPE_REPORT,
    }
    for query, sql in pairs.items():
        assert bag(query(spark, tables).collect()) == bag(con.execute(sql).fetchall()), query.__name__
