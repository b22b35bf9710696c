from collections import Counter

from clickshare.plans import catalog


def test_quarantine_summary_agrees_with_the_quarantines(spark, tables):
    got = {(r.source, r.reason): r.lines for r in catalog.quarantine_summary(spark, tables).collect()}
    assert got[("click_log", "fewer_than_4_tokens")] == catalog.quarantine_bad_lines(spark, tables).count()
    report_reasons = Counter(r.reason for r in catalog.report_parse_quarantine(spark, tables).collect())
    assert {k[1]: v for k, v in got.items() if k[0] == "report_lines"} == dict(report_reasons)
    wide_lines = spark.read.parquet(f"{tables}/wide_log.parquet").count()
    wide_bad = sum(v for (s, _), v in got.items() if s == "wide_log")
    assert wide_bad == wide_lines - catalog.parse_wide_log(spark, tables).count()
    counts_bad = got.get(("count_lines", "fewer_than_3_fields"), 0) + got.get(("count_lines", "bad_count"), 0)
    all_counts = spark.read.parquet(f"{tables}/count_lines.parquet").count()
    assert counts_bad == all_counts - catalog.read_stored_counts(spark, tables).count()
    conflict_lines = sum(r.n_lines for r in catalog.stored_counts_conflicts(spark, tables).collect())
    assert got.get(("count_lines", "conflicting_count"), 0) == conflict_lines


def test_wide_log_reasons_in_order(spark):
    from clickshare.plans.quality import wide_log_reasons

    from tests.conftest import lines_df

    def line(event="20260301001914", receive="20260301001918", price="0.25", date="20260301", n=45):
        tokens = [event, "101"] + ["x"] * 17 + [receive] + ["y"] * 18 + [price] + ["z"] * 5 + [date]
        return "\t".join(tokens[:n])

    # wide log lines made up for the test, one per problem
    lines = [line(), line(n=12), line(event="20260230001914"), line(receive="2026030100191"),
             line(date="20261301"), line(price="1.2.3"), line(price="-0.5")]
    got = {(r.reason, r.lines) for r in wide_log_reasons(lines_df(spark, lines)).collect()}
    assert got == {("token_count", 1), ("bad_time", 2), ("bad_date", 1), ("bad_price", 1)}
