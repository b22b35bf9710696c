"""Batch jobs: stored text, resuming, applying a batch once, replacing output, the command line."""

import os
import subprocess
import sys
import tempfile

import pytest

from clickshare.plans import jobs, logshare
from clickshare.sources import stored
from clickshare.sources.text import read_lines, write_lines

from tests.conftest import bag, lines_df

# A click log made up for the test, with short, empty and separator-only lines.
LOG = ["101 d01 110 Tab3,4 6.0.1 1 1", "101 d02 110 Tab3,4 7.1.2 1 1", "101 d03 120 Phone5,2 7.1.2 0 1",
       "20 d04 120 Phone5,2 8.0 1 0", "20 d05 130  Tab2,1", "9 d07", "", "   ", "101;d09;x;;8.0;1;1"]


def test_counts_text_round_trip_keeps_empty_fields(spark):
    out = tempfile.mkdtemp(prefix="counts-")
    log = lines_df(spark, LOG + [" 5 a b c"])
    jobs.run_attribute_counts(log, f"{out}/counts", quarantine_path=f"{out}/q")
    back = stored.read_stored_counts(read_lines(spark, f"{out}/counts"))
    assert bag(back.collect()) == bag(logshare.attribute_counts(log).collect())
    assert ("101", "", 1) in [tuple(r) for r in back.collect()]
    assert ("", "b", 1) in [tuple(r) for r in back.collect()]
    quarantined = sorted(r.value for r in read_lines(spark, f"{out}/q").collect())
    assert quarantined == sorted(["1\t", "0\t   ", "2\t9 d07"])


def test_staged_report_from_log_resumes_and_equals_the_direct_report(spark):
    log = lines_df(spark, LOG)
    work = tempfile.mkdtemp(prefix="staged-")
    first = bag(jobs.run_staged_report_from_log(spark, log, work, f"{work}/report").collect())
    assert first == bag(logshare.direct_report(log).collect())
    # a rerun finds stage one complete and builds the same report from the stored files
    other_log = lines_df(spark, ["1 2 3 4"])
    assert bag(jobs.run_staged_report_from_log(spark, other_log, work, f"{work}/report").collect()) == first
    # other parameters do not find the outputs of these
    by_os = jobs.run_staged_report_from_log(spark, log, work, f"{work}/os", jobs.LogParams(0, 2))
    assert bag(by_os.collect()) == bag(logshare.direct_report(log, 0, 2).collect())
    # unfinished totals are summed again from the finished counts
    os.remove(f"{work}/key=0,attr=3/totals/_SUCCESS")
    assert bag(jobs.run_staged_report_from_log(spark, other_log, work, f"{work}/report").collect()) == first
    # unfinished counts are never read: stage one runs again, totals included
    os.remove(f"{work}/key=0,attr=3/counts/_SUCCESS")
    rebuilt = bag(jobs.run_staged_report_from_log(spark, other_log, work, f"{work}/report").collect())
    assert rebuilt == bag(logshare.direct_report(other_log).collect())


def test_a_batch_is_applied_at_most_once(spark):
    store = tempfile.mkdtemp(prefix="merge-")
    counts = lines_df(spark, ["101\tTab3,4\t10", "7\tx\t1", "7\tx\t2"])
    totals = lines_df(spark, ["101\t40", "8\t3"])
    log = lines_df(spark, LOG)
    state = jobs.apply_batch(spark, store, "b1", counts, totals, log)
    first_counts = bag(stored.read_stored_counts(read_lines(spark, f"{state}/counts")).collect())
    jobs.apply_batch(spark, store, "b1", counts, totals, log)
    assert bag(stored.read_stored_counts(read_lines(spark, f"{state}/counts")).collect()) == first_counts
    got = dict(((r.app_id, r.attr), r.clicks) for r in stored.read_stored_counts(
        read_lines(spark, f"{state}/counts")).collect())
    assert got[("101", "Tab3,4")] == 12 and ("7", "x") not in got and got[("101", "")] == 1
    totals_back = dict(tuple(r) for r in stored.read_stored_totals(read_lines(spark, f"{state}/totals")).collect())
    assert totals_back == {"101": 44, "8": 3, "20": 2}
    with pytest.raises(ValueError):
        jobs.apply_batch(spark, store, "a/b", counts, totals, log)


def test_batches_add_up_and_each_counts_once(spark):
    store = tempfile.mkdtemp(prefix="batches-")
    counts, totals = lines_df(spark, ["101\tx\t10"]), lines_df(spark, ["101\t10"])
    batches = {"b1": ["101 d r x"] * 2, "b2": ["101 d r x", "101 d r y", "7 d r z", "short"]}
    for name in ["b1", "b2", "b1"]:
        state = jobs.apply_batch(spark, store, name, counts, totals, lines_df(spark, batches[name]))
    assert bag(stored.read_stored_counts(read_lines(spark, f"{state}/counts")).collect()) == bag(
        [("101", "x", 13), ("101", "y", 1), ("7", "z", 1)])
    assert bag(stored.read_stored_totals(read_lines(spark, f"{state}/totals")).collect()) == bag(
        [("101", 14), ("7", 1)])


def test_second_write_replaces_the_first(spark):
    out = tempfile.mkdtemp(prefix="overwrite-")
    write_lines(spark.createDataFrame([(str(i),) for i in range(50)], "value string").repartition(5), out)
    write_lines(spark.createDataFrame([("only",)], "value string").coalesce(1), out)
    assert [r.value for r in read_lines(spark, out).collect()] == ["only"]


def test_command_line_rejects_bad_index_before_reading():
    missing = os.path.join(tempfile.mkdtemp(prefix="cli-"), "no-such-log")
    result = subprocess.run([sys.executable, "-m", "clickshare.plans.cli", "counts", "--log", missing,
                             "--out", missing + "-out", "--attr-index", "x3"], capture_output=True, text=True)
    assert result.returncode != 0 and "attr-index" in result.stderr
    assert not os.path.exists(missing + "-out")


def test_log_params_validate_on_construction():
    with pytest.raises(ValueError):
        jobs.LogParams(0, -1)
    assert jobs.LogParams("1", "11").min_tokens == 12


def test_command_line_report_end_to_end(tmp_path):
    log = tmp_path / "log.txt"
    # a click log made up for the test
    log.write_text("101 d01 110 Tab3,4\n101 d02 110 Phone5,2\n101 d03 110 Tab3,4 x\n9 d07\n20;d04;1;Tab3,4\n",
                   encoding="utf-8")
    out = tmp_path / "report"
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")]))
    cmd = [sys.executable, "-m", "clickshare.plans.cli", "direct-report", "--log", str(log), "--out", str(out),
           "--quarantine", str(tmp_path / "q")]
    first = subprocess.run(cmd, capture_output=True, text=True, env=env, timeout=600)
    assert first.returncode == 0, first.stderr[-2000:]
    lines = sorted(line for p in out.glob("part-*") for line in p.read_text(encoding="utf-8").splitlines())
    assert lines == ['{"101":{"Phone5,2":"0.3333333333333333","Tab3,4":"0.6666666666666666"}}',
                     '{"20":{"Tab3,4":"1.0"}}']
    quarantined = [line for p in (tmp_path / "q").glob("part-*") for line in p.read_text(encoding="utf-8").splitlines()]
    assert quarantined == ["2\t9 d07"]
    missing = subprocess.run(cmd[:5] + [str(tmp_path / "absent")] + cmd[6:], capture_output=True, text=True,
                             env=env, timeout=600)
    assert missing.returncode != 0


def test_every_command_line_job(spark, tmp_path):
    from clickshare.plans import cli

    # inputs made up for the test
    log = tmp_path / "log.txt"
    log.write_text("101 d01 110 Tab3,4 6.0.1 1 1\n101 d02 110 Phone5,2 7.1.2 0 1\n20 d04 120 Phone5,2 8.0 1 0\n"
                   "9 d07\n", encoding="utf-8")
    wide_line = "\t".join(["20260301001914", "101"] + ["x"] * 17 + ["20260301001918"] + ["y"] * 18
                          + ["0.25"] + ["z"] * 5 + ["20260301"])
    wide_log = tmp_path / "wide.txt"
    wide_log.write_text(wide_line + "\nshort line\n", encoding="utf-8")
    counts = tmp_path / "counts"
    totals = tmp_path / "totals"
    out = tmp_path / "out"

    def run(*argv):
        assert cli.main([str(a) for a in argv], spark) == 0

    def text(path):
        return sorted(r.value for r in read_lines(spark, str(path)).collect())

    run("counts", "--log", log, "--out", counts, "--quarantine", tmp_path / "q")
    assert text(counts) == ["101\tPhone5,2\t1", "101\tTab3,4\t1", "20\tPhone5,2\t1"]
    run("totals", "--log", log, "--out", totals)
    assert text(totals) == ["101\t2", "20\t1", "9\t1"]
    run("staged-report", "--counts", counts, "--totals", totals, "--out", out / "staged")
    assert text(out / "staged") == ['{"101":{"Phone5,2":"0.5","Tab3,4":"0.5"}}', '{"20":{"Phone5,2":"1.0"}}',
                                    '{"9":{}}']
    run("log-and-counts-report", "--log", log, "--counts", counts, "--out", out / "joined")
    assert text(out / "joined") == text(out / "staged")
    run("staged-from-log", "--log", log, "--work", tmp_path / "work", "--out", out / "from-log")
    run("direct-report", "--log", log, "--out", out / "direct", "--attr-index", "4")
    assert text(out / "direct")[0] == '{"101":{"6.0.1":"0.5","7.1.2":"0.5"}}'
    assert text(out / "from-log") == ['{"101":{"Phone5,2":"0.5","Tab3,4":"0.5"}}', '{"20":{"Phone5,2":"1.0"}}']
    run("merge-batch", "--counts", counts, "--totals", totals, "--log", log, "--store", tmp_path / "store",
        "--batch-id", "b1")
    assert text(tmp_path / "store" / "state=1" / "totals") == ["101\t4", "20\t2", "9\t1"]
    run("parse-log", "--log", log, "--out", out / "typed", "--quarantine", out / "typed-q")
    assert spark.read.parquet(str(out / "typed")).count() == 3 and text(out / "typed-q") == ["9 d07"]
    run("parse-wide-log", "--log", wide_log, "--out", out / "wide", "--quarantine", out / "wide-q")
    row = spark.read.parquet(str(out / "wide")).first()
    assert row.app_id == "101" and row.bid_price == 0.25 and str(row.log_date) == "2026-03-01"
    assert text(out / "wide-q") == ["short line"]


def test_command_line_quarantines(spark, tmp_path):
    from clickshare.plans import cli

    # inputs made up for the test, broken lines included
    log = tmp_path / "log.txt"
    log.write_text("101 d01 110 Tab3,4\n   \n9 d07\n", encoding="utf-8")
    counts = tmp_path / "counts.txt"
    counts.write_text("101\tTab3,4\t3\n101\tx\t1\n101\tx\t2\nbad line\n", encoding="utf-8")
    totals = tmp_path / "totals.txt"
    totals.write_text("101\t4\n7\t1\n7\t2\nno-total\n", encoding="utf-8")
    q = tmp_path / "q"

    def run(*argv):
        assert cli.main([str(a) for a in argv], spark) == 0

    def text(path):
        return sorted(r.value for r in read_lines(spark, str(path)).collect())

    run("totals", "--log", log, "--out", tmp_path / "t", "--quarantine", q / "totals")
    assert text(tmp_path / "t") == ["101\t1", "9\t1"] and text(q / "totals") == ["0\t   "]
    run("staged-report", "--counts", counts, "--totals", totals, "--out", tmp_path / "r", "--quarantine", q / "staged")
    assert text(tmp_path / "r") == ['{"101":{"Tab3,4":"0.75"}}']
    assert text(q / "staged" / "reason=count_lines") == ["bad line"]
    assert text(q / "staged" / "reason=count_conflicts") == ["101\tx\t1", "101\tx\t2"]
    assert text(q / "staged" / "reason=total_lines") == ["no-total"]
    assert text(q / "staged" / "reason=total_conflicts") == ["7\t1", "7\t2"]
    run("log-and-counts-report", "--log", log, "--counts", counts, "--out", tmp_path / "lc", "--quarantine", q / "lc")
    assert text(q / "lc" / "log_lines") == ["0\t   "]
    run("staged-from-log", "--log", log, "--work", tmp_path / "w", "--out", tmp_path / "sfl",
        "--quarantine", q / "sfl")
    assert text(q / "sfl") == ["0\t   ", "2\t9 d07"]
    run("merge-batch", "--counts", counts, "--totals", totals, "--log", log, "--store", tmp_path / "store",
        "--batch-id", "b1", "--report", tmp_path / "inc")
    assert text(tmp_path / "inc") == ['{"101":{"Tab3,4":"0.8"}}']
    assert text(tmp_path / "store" / "state=1" / "quarantine" / "reason=count_lines") == ["bad line"]
    table = tmp_path / "clicks"
    spark.createDataFrame([(1, "a", "m"), (1, "a", "m"), (2, "a", None), (3, None, "m")],
                          "click_id long, app_id string, device_model string").write.parquet(str(table))
    run("table-report", "--table", table, "--out", tmp_path / "tr", "--quarantine", q / "tr")
    assert text(tmp_path / "tr") == ['{"a":{"m":"1.0"}}']
    assert spark.read.parquet(str(q / "tr")).count() == 2
    wide = tmp_path / "wide.txt"
    wide.write_text("\t".join(["20260301001914"] + ["x"] * 43 + ["20260301"]) + "\nshort\n", encoding="utf-8")
    run("wide-daily-os", "--log", wide, "--out", tmp_path / "wd", "--quarantine", q / "wd")
    assert text(q / "wd") == ["short"] and spark.read.parquet(str(tmp_path / "wd")).count() == 1
    run("wide-late-rows", "--log", wide, "--out", tmp_path / "wl", "--quarantine", q / "wl")
    assert text(q / "wl") == ["short"]
