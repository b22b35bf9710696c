"""Command-line entry for the batch jobs.

    python -m clickshare.plans.cli counts --log PATH --out PATH [--key-index 0] [--attr-index 3]
    python -m clickshare.plans.cli totals --log PATH --out PATH
    python -m clickshare.plans.cli direct-report --log PATH --out PATH [--key-index 0] [--attr-index 3] [--strict]
    python -m clickshare.plans.cli staged-report --counts PATH --totals PATH --out PATH
    python -m clickshare.plans.cli staged-from-log --log PATH --work PATH --out PATH
    python -m clickshare.plans.cli log-and-counts-report --log PATH --counts PATH --out PATH
    python -m clickshare.plans.cli merge-batch --counts PATH --totals PATH --log PATH --store PATH --batch-id ID
    python -m clickshare.plans.cli parse-log --log PATH --out PATH --quarantine PATH
    python -m clickshare.plans.cli parse-wide-log --log PATH --out PATH --quarantine PATH
    python -m clickshare.plans.cli wide-daily-os --log PATH --out PATH --quarantine PATH
    python -m clickshare.plans.cli wide-late-rows --log PATH --out PATH --quarantine PATH
    python -m clickshare.plans.cli table-report --table PATH --out PATH [--key app_id] [--attr device_model]
                                               [--quarantine PATH] [--dedup-key click_id]

Indexes are checked before any input is read.  Outputs replace earlier
output; any error ends the process with a non-zero status and the output
folder is never left holding a result marked complete that is partial.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from clickshare.functions.tokens import validate_index
from clickshare.plans import jobs, widelog
from clickshare.session import build_session
from clickshare.sources import narrow, wide
from clickshare.sources.text import read_lines, write_lines, write_table


def _index(text: str) -> int:
    try:
        return validate_index(text)
    except ValueError as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="clickshare", description="Share-of-total jobs on click logs.")
    sub = p.add_subparsers(dest="job", required=True)

    def log_job(name, help_text, out=True):
        s = sub.add_parser(name, help=help_text)
        s.add_argument("--log", required=True, nargs="+")
        if out:
            s.add_argument("--out", required=True)
        return s

    for name, text in [("counts", "clicks per (app, attribute)"), ("direct-report", "JSON share report from the log")]:
        s = log_job(name, text)
        s.add_argument("--key-index", type=_index, default=0)
        s.add_argument("--attr-index", type=_index, default=3)
        s.add_argument("--quarantine")
    s.add_argument("--strict", action="store_true", help="fail, and write nothing, if a line lacks a token")
    s = log_job("totals", "clicks per app")
    s.add_argument("--quarantine")
    s = sub.add_parser("staged-report", help="JSON report from stored counts and totals")
    s.add_argument("--counts", required=True)
    s.add_argument("--totals", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--quarantine")
    s = log_job("staged-from-log", "store counts and totals, then build the report; resumable")
    s.add_argument("--work", required=True)
    s.add_argument("--key-index", type=_index, default=0)
    s.add_argument("--attr-index", type=_index, default=3)
    s.add_argument("--quarantine")
    s = log_job("log-and-counts-report", "JSON report from stored counts and log totals")
    s.add_argument("--counts", required=True)
    s.add_argument("--quarantine")
    s = log_job("merge-batch", "merge a log batch into stored counts and totals, at most once", out=False)
    s.add_argument("--counts", required=True)
    s.add_argument("--totals", required=True)
    s.add_argument("--store", required=True)
    s.add_argument("--batch-id", required=True)
    s.add_argument("--report")
    for name in ("parse-log", "parse-wide-log", "wide-daily-os", "wide-late-rows"):
        s = log_job(name, "typed table of the well-formed lines" if name.startswith("parse") else
                    "share of OS names per log date and app" if name == "wide-daily-os" else
                    "late lines per log date")
        s.add_argument("--quarantine", required=True)
    s = sub.add_parser("table-report", help="JSON share report of a Parquet table")
    s.add_argument("--table", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--key", default="app_id")
    s.add_argument("--attr", default="device_model")
    s.add_argument("--quarantine")
    s.add_argument("--dedup-key")
    s.add_argument("--dedup-order", default="received_ts")
    return p


def run(args: argparse.Namespace, spark: SparkSession | None = None) -> None:
    """Run one job; a session passed in is used and left running, else one is made and stopped."""
    own = spark is None
    spark = spark or build_session(app_name=f"clickshare-{args.job}")
    try:
        lines = read_lines(spark, args.log) if getattr(args, "log", None) else None
        if args.job == "counts":
            jobs.run_attribute_counts(lines, args.out, jobs.LogParams(args.key_index, args.attr_index),
                                      args.quarantine)
        elif args.job == "direct-report":
            jobs.run_direct_report(lines, args.out, jobs.LogParams(args.key_index, args.attr_index),
                                   args.quarantine, args.strict)
        elif args.job == "totals":
            jobs.run_app_totals(lines, args.out, quarantine_path=args.quarantine)
        elif args.job == "staged-report":
            jobs.run_staged_report(spark, args.counts, args.totals, args.out, args.quarantine)
        elif args.job == "staged-from-log":
            jobs.run_staged_report_from_log(spark, lines, args.work, args.out,
                                            jobs.LogParams(args.key_index, args.attr_index), args.quarantine)
        elif args.job == "log-and-counts-report":
            jobs.run_log_and_counts_report(lines, read_lines(spark, args.counts), args.out, args.quarantine)
        elif args.job == "merge-batch":
            jobs.apply_batch(spark, args.store, args.batch_id, read_lines(spark, args.counts),
                             read_lines(spark, args.totals), lines, report_path=args.report)
        elif args.job == "wide-daily-os":
            write_table(widelog.daily_os_share(lines), args.out)
            write_lines(widelog.daily_os_quarantine(lines), args.quarantine)
        elif args.job == "wide-late-rows":
            write_table(widelog.late_rows_by_date(lines), args.out)
            write_lines(widelog.late_rows_quarantine(lines), args.quarantine)
        elif args.job == "table-report":
            jobs.run_table_report(spark.read.parquet(args.table), args.out, args.key, args.attr,
                                  args.quarantine, args.dedup_key, args.dedup_order)
        elif args.job == "parse-log":
            write_table(narrow.parse_click_log(lines), args.out)
            write_lines(narrow.click_log_quarantine(lines), args.quarantine)
        elif args.job == "parse-wide-log":
            write_table(wide.parse_wide_log(lines), args.out)
            write_lines(wide.wide_quarantine(lines), args.quarantine)
    finally:
        if own:
            spark.stop()


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    run(args, spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
