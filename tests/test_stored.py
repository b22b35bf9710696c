import math

from clickshare.operators.shares import join_counts_totals, report_from_counts_and_totals
from clickshare.sources import stored

from tests.conftest import lines_df


def counts_df(spark, rows):
    return spark.createDataFrame(rows, "app_id string, attr string, clicks bigint")


def totals_df(spark, rows):
    return spark.createDataFrame(rows, "app_id string, total bigint")


def test_count_lines_parse_and_quarantine(spark):
    # stored count lines made up for the test, broken ones included
    lines = ["a\tx\t3", "a\t\t2", "a\ty\t12.0", "a\tz\t", "a\tw\t-3", "a\tv\t5\textra", "b\tq",
             "c\tu\t99999999999999999999", "d\tspace x\t7", "e\tx\t007"]
    df = lines_df(spark, lines)
    got = sorted(tuple(r) for r in stored.read_stored_counts(df).collect())
    assert got == [("a", "", 2), ("a", "v", 5), ("a", "x", 3), ("d", "space x", 7), ("e", "x", 7)]
    bad = sorted(r.value for r in stored.parsed_count_lines(df).where("NOT valid").collect())
    assert bad == sorted(["a\ty\t12.0", "a\tz\t", "a\tw\t-3", "b\tq", "c\tu\t99999999999999999999"])


def test_total_lines_use_the_tokenizer(spark):
    # stored total lines made up for the test
    lines = ["a\t5", "b 6 7", "c", "d\tx", "\t8", "e;9", ""]
    got = sorted(tuple(r) for r in stored.read_stored_totals(lines_df(spark, lines)).collect())
    assert got == [("", 8), ("a", 5), ("b", 6), ("e", 9)]


def test_conflicts_are_left_out_and_listed(spark):
    rows = [("a", "x", 1), ("a", "x", 1), ("a", "y", 2), ("a", "y", 3), ("b", "x", 4)]
    kept = sorted(tuple(r) for r in stored.consistent_counts(counts_df(spark, rows)).collect())
    assert kept == [("a", "x", 1), ("b", "x", 4)]
    conflicts = [tuple(r) for r in stored.count_conflicts(counts_df(spark, rows)).collect()]
    assert conflicts == [("a", "y", 2, 2, 2, 3)]


def test_joins_of_counts_and_totals(spark):
    counts = counts_df(spark, [("10", "x", 1), ("10", "y", 3), ("20", "x", 2), ("40", "x", 0),
                               ("50", "x", 3), ("60", "x", 1), ("70", "", 1)])
    totals = totals_df(spark, [("10", 4), ("30", 5), ("50", 2), ("60", 2000), ("70", 1)])
    got = {r.app_id: r.json for r in report_from_counts_and_totals(counts, totals).collect()}
    assert got == {
        "10": '{"10":{"x":"0.25","y":"0.75"}}',
        "20": '{"20":{"x":"Infinity"}}',
        "30": '{"30":{}}',
        "40": '{"40":{"x":"NaN"}}',
        "50": '{"50":{"x":"1.5"}}',
        "60": '{"60":{"x":"5.0E-4"}}',
        "70": '{"70":{"":"1.0"}}',
    }
    long = {(r.app_id, r.attr): r for r in join_counts_totals(counts, totals).collect()}
    assert long[("30", None)].total == 5 and long[("30", None)].share is None
    assert math.isinf(long[("20", "x")].share) and long[("20", "x")].total == 0
    assert math.isnan(long[("40", "x")].share)


def test_planned_entry_points(spark, tmp_path):
    from clickshare.operators.ordering import sort_by_key
    from clickshare.operators.shares import join_log, share_report, staged_share_report
    from clickshare.sources.text import write_report, write_tsv

    # rows made up for the test
    table = spark.createDataFrame([("101", "Tab3,4"), ("101", "Phone5,2"), ("101", "Tab3,4"), ("9", None),
                                   (None, "x"), ("20", "Tab2,1")], "app string, model string")
    report = share_report(table, "app", "model")
    assert sorted(r.json for r in report.collect()) == [
        '{"101":{"Phone5,2":"0.3333333333333333","Tab3,4":"0.6666666666666666"}}', '{"20":{"Tab2,1":"1.0"}}']
    write_report(report, str(tmp_path / "r"))
    assert len(spark.read.text(str(tmp_path / "r")).collect()) == 2
    counts = counts_df(spark, [("101", "x", 1)])
    write_tsv(counts, str(tmp_path / "c"), ["app_id", "attr", "clicks"])
    write_tsv(totals_df(spark, [("101", 4)]), str(tmp_path / "t"), ["app_id", "total"])
    again = staged_share_report(stored.read_counts(spark, str(tmp_path / "c")), stored.read_totals(spark, str(tmp_path / "t")))
    assert [r.json for r in again.collect()] == ['{"101":{"x":"0.25"}}']
    clicks = spark.createDataFrame([("101",), ("101",)], "app_id string")
    assert [(r.clicks, r.total, r.share) for r in join_log(counts, clicks).collect()] == [(1, 2, 0.5)]
    ordered = sort_by_key(totals_df(spark, [("9", 1), ("100", 2), ("20", 3)]), "app_id", position="pos")
    assert sorted((r.pos, r.app_id) for r in ordered.collect()) == [(1, "100"), (2, "20"), (3, "9")]
