"""The batch jobs: counts, totals, direct and staged reports, incremental merges.

Every job validates its parameters before reading anything, writes its
result as text that replaces earlier output, and lets errors propagate so the
process ends with a failure status.  Spark's committer publishes output only
when the whole write succeeded and marks it with ``_SUCCESS``; the staged
jobs use that marker to tell finished stages from interrupted ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickshare.functions.tokens import validate_index
from clickshare.operators.logs import line_fields, needed_tokens
from clickshare.operators.shares import report_from_counts, report_from_counts_and_totals, share_report
from clickshare.operators.upsert import add_by_key
from clickshare.plans import logshare
from clickshare.session import new_work_dir, work_root
from clickshare.sources import stored
from clickshare.sources.clicks import first_deliveries
from clickshare.sources.text import path_complete, read_lines, read_report, split_rows, write_lines, write_tsv


#: Copies of one quarantined line that are held at a time.
COPIES = 10_000


@dataclass(frozen=True)
class LogParams:
    """Positional parameters of a log job, checked on construction."""

    key_index: int = 0
    attr_index: int = 3

    def __post_init__(self):
        object.__setattr__(self, "key_index", validate_index(self.key_index, "key index"))
        object.__setattr__(self, "attr_index", validate_index(self.attr_index, "attribute index"))

    @property
    def min_tokens(self) -> int:
        return needed_tokens(self.key_index, self.attr_index)


def counts_with_quarantine(lines: DataFrame, params: LogParams = LogParams(),
                           value: str = "value") -> DataFrame:
    """Counts of good lines and the quarantined lines from one scan, materialized once.

    Good lines are grouped by (app, attribute); a short line is grouped by its
    own text instead (``bad_line``), keeping how often it occurred.  The
    aggregate is checkpointed to the shared checkpoint folder, so writing the
    counts and writing the quarantine read it rather than the log again.
    """
    fields = line_fields(lines, params.key_index, params.attr_index, value, keep=[value])
    good = F.col("n_tokens") >= params.min_tokens
    keyed = fields.select(F.when(good, F.col("app_id")).alias("app_id"), F.when(good, F.col("attr")).alias("attr"),
                          F.when(~good, F.col(value)).alias("bad_line"),
                          F.when(~good, F.col("n_tokens")).alias("bad_tokens"))
    combined = keyed.groupBy("app_id", "attr", "bad_line", "bad_tokens").agg(F.count(F.lit(1)).alias("clicks"))
    work_root(lines.sparkSession)
    return combined.checkpoint(eager=True)


def _good_part(combined: DataFrame) -> DataFrame:
    return combined.filter(F.col("bad_tokens").isNull()).select("app_id", "attr", "clicks")


def _quarantine_part(combined: DataFrame) -> DataFrame:
    """Every copy of every short line; copies are made a bounded number at a time."""
    line = F.concat_ws("\t", F.col("bad_tokens").cast("string"), F.col("bad_line"))
    parts = combined.filter(F.col("bad_tokens").isNotNull()).select(
        line.alias("value"), "clicks", F.explode(F.sequence(F.lit(0), F.col("clicks") - 1, F.lit(COPIES))).alias("done"))
    copies = F.least(F.col("clicks") - F.col("done"), F.lit(COPIES)).cast("int")
    return parts.select(F.explode(F.array_repeat("value", copies)).alias("value"))


def run_attribute_counts(lines: DataFrame, out_path: str, params: LogParams = LogParams(),
                         quarantine_path: str | None = None) -> None:
    """Store clicks per (app, attribute) of the good lines as ``app TAB attr TAB clicks``.

    With ``quarantine_path`` the short lines are stored too, as
    ``n_tokens TAB line``, from the same scan of the log.
    """
    if quarantine_path is None:
        counts = logshare.attribute_counts(lines, params.key_index, params.attr_index)
        write_tsv(counts, out_path, ["app_id", "attr", "clicks"])
        return
    combined = counts_with_quarantine(lines, params)
    # counts come last: once they are marked complete, a rerun does not come back to the quarantine
    write_lines(_quarantine_part(combined), quarantine_path)
    write_tsv(_good_part(combined), out_path, ["app_id", "attr", "clicks"])


def totals_with_quarantine(lines: DataFrame, key_index: int = 0, min_tokens: int | None = None,
                           value: str = "value") -> DataFrame:
    """Per-app totals and the uncounted lines from one scan, materialized once.

    Like :func:`counts_with_quarantine`: counted lines are grouped by app,
    the others by their own text; the aggregate is checkpointed so both
    outputs read it instead of the log.
    """
    key_index = validate_index(key_index, "key index")
    need = max(key_index + 1, min_tokens or 0)
    fields = line_fields(lines, key_index, None, value, keep=[value])
    good = F.col("n_tokens") >= need
    combined = (fields.select(F.when(good, F.col("app_id")).alias("app_id"),
                              F.when(~good, F.col(value)).alias("bad_line"),
                              F.when(~good, F.col("n_tokens")).alias("bad_tokens"))
                .groupBy("app_id", "bad_line", "bad_tokens").agg(F.count(F.lit(1)).alias("clicks")))
    work_root(lines.sparkSession)
    return combined.checkpoint(eager=True)


def _totals_part(combined: DataFrame) -> DataFrame:
    return combined.filter(F.col("bad_tokens").isNull()).select("app_id", F.col("clicks").alias("total"))


def run_app_totals(lines: DataFrame, out_path: str, key_index: int = 0,
                   min_tokens: int | None = None, quarantine_path: str | None = None) -> None:
    """Store clicks per app as ``app TAB total``.

    By default every line with a token counts; ``min_tokens`` restricts the
    totals to the good lines of an attribute job.  With ``quarantine_path``
    the uncounted lines are stored too (``n_tokens TAB line``), from the same
    scan of the log.
    """
    if quarantine_path is None:
        write_tsv(logshare.app_totals(lines, key_index, min_tokens), out_path, ["app_id", "total"])
        return
    combined = totals_with_quarantine(lines, key_index, min_tokens)
    write_tsv(_totals_part(combined), out_path, ["app_id", "total"])
    write_lines(_quarantine_part(combined), quarantine_path)


class ShortLineError(ValueError):
    """A strict run met log lines that lack a token it needs."""


def _strict_counts(lines: DataFrame, params: LogParams) -> DataFrame:
    """Counts of all lines, materialized; :class:`ShortLineError` if one lacks the key or attribute token."""
    fields = line_fields(lines, params.key_index, params.attr_index)
    work_root(lines.sparkSession)
    both = F.col("app_id").isNotNull() & F.col("attr").isNotNull()
    counts = (fields.groupBy(F.when(both, F.col("app_id")).alias("app_id"), F.when(both, F.col("attr")).alias("attr"))
              .agg(F.count(F.lit(1)).alias("clicks")).checkpoint(eager=True))
    short = counts.where("app_id IS NULL").first()
    if short:
        raise ShortLineError(f"{short.clicks} log lines have fewer than {params.min_tokens} tokens; nothing was written")
    return counts


def run_direct_report(lines: DataFrame, out_path: str, params: LogParams = LogParams(),
                      quarantine_path: str | None = None, strict: bool = False) -> None:
    """Write one JSON share document per app, from the log alone (and its quarantine, same scan).

    A ``strict`` run needs its tokens on every line.  One short line fails it with
    :class:`ShortLineError` before anything at ``out_path`` is touched.
    """
    if strict:
        if quarantine_path:
            raise ValueError("a strict run has no quarantine")
        write_lines(report_from_counts(_strict_counts(lines, params)), out_path, "json")
        return
    if quarantine_path is None:
        write_lines(logshare.direct_report(lines, params.key_index, params.attr_index), out_path, "json")
        return
    combined = counts_with_quarantine(lines, params)
    write_lines(report_from_counts(_good_part(combined)), out_path, "json")
    write_lines(_quarantine_part(combined), quarantine_path)


def staged_report(spark: SparkSession, counts_path: str, totals_path: str) -> DataFrame:
    """The report from stored counts and totals alone (validated, de-duplicated)."""
    counts, totals = stored.staged_inputs(read_lines(spark, counts_path), read_lines(spark, totals_path))
    return report_from_counts_and_totals(counts, totals)


def log_and_counts_report(lines: DataFrame, count_lines: DataFrame) -> DataFrame:
    """The report from stored counts and totals counted from the raw log."""
    counts = stored.consistent_counts(stored.read_stored_counts(count_lines))
    return report_from_counts_and_totals(counts, logshare.app_totals(lines))


def checked_stored_lines(quarantine_dir: str, count_lines: DataFrame,
                         total_lines: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Read stored counts and totals once; returns the rows of the valid lines, repeats included.

    The other lines are stored as they were in text folders of ``quarantine_dir``: ``reason=count_lines`` and
    ``reason=total_lines`` hold those that do not parse, ``reason=count_conflicts`` and ``reason=total_conflicts``
    valid ones that contradict each other.
    """
    work = new_work_dir(count_lines.sparkSession, "stored-lines")
    counts, bad = split_rows(stored.parsed_count_lines(count_lines), F.col("valid"), f"{work}/counts")
    left_out, totals = {"count_lines": bad, "count_conflicts": stored.conflicting_count_lines(counts)}, None
    if total_lines is not None:
        totals, bad = split_rows(stored.parsed_total_lines(total_lines), F.col("valid"), f"{work}/totals")
        left_out |= {"total_lines": bad, "total_conflicts": stored.conflicting_total_lines(totals)}
    tagged = [rows.select("value", F.lit(reason).alias("reason")) for reason, rows in left_out.items()]
    reduce(DataFrame.union, tagged).write.mode("overwrite").partitionBy("reason").text(quarantine_dir)
    return counts, totals


def write_staged_report(count_lines: DataFrame, total_lines: DataFrame, out_path: str, quarantine_dir: str) -> None:
    """Write the report from stored lines, and the lines it leaves out, from one read of each."""
    counts, totals = stored.without_conflicts(*checked_stored_lines(quarantine_dir, count_lines, total_lines))
    write_lines(report_from_counts_and_totals(counts, totals), out_path, "json")


def run_staged_report(spark: SparkSession, counts_path: str, totals_path: str, out_path: str,
                      quarantine_dir: str | None = None) -> None:
    """Write the report built from stored counts and totals (and what was quarantined from them)."""
    if quarantine_dir:
        write_staged_report(read_lines(spark, counts_path), read_lines(spark, totals_path), out_path, quarantine_dir)
    else:
        write_lines(staged_report(spark, counts_path, totals_path), out_path, "json")


def run_log_and_counts_report(lines: DataFrame, count_lines: DataFrame, out_path: str,
                              quarantine_dir: str | None = None) -> None:
    """Write the report from stored counts and log totals; quarantine bad count lines and token-less
    log lines (the log is scanned once either way)."""
    if not quarantine_dir:
        write_lines(log_and_counts_report(lines, count_lines), out_path, "json")
        return
    combined = totals_with_quarantine(lines)
    counts = stored.consistent_counts(checked_stored_lines(quarantine_dir, count_lines)[0])
    write_lines(report_from_counts_and_totals(counts, _totals_part(combined)), out_path, "json")
    write_lines(_quarantine_part(combined), f"{quarantine_dir}/log_lines")


def run_staged_report_from_log(spark: SparkSession, lines: DataFrame, work_dir: str, out_path: str,
                               params: LogParams = LogParams(), quarantine_path: str | None = None) -> DataFrame:
    """Stage one stores counts and totals of the good lines; stage two builds the report from them.

    Stage one scans the log once: the counts are written, and the totals are
    summed from the stored counts (the good lines of an app are exactly the
    lines its counts add up).  A stage whose output carries the completion
    marker is not run again, so a rerun after a stop resumes with stage two;
    an unfinished stage-one output is never read, it is rewritten.  Other
    indexes have stage-one outputs of their own; another log needs another
    ``work_dir``.  Returns the report as written.
    """
    stage = f"{work_dir}/key={params.key_index},attr={params.attr_index}"
    counts_path, totals_path = f"{stage}/counts", f"{stage}/totals"
    totals_done = path_complete(spark, totals_path)
    if not path_complete(spark, counts_path):
        run_attribute_counts(lines, counts_path, params, quarantine_path)
        totals_done = False
    if not totals_done:
        stored_counts = stored.read_stored_counts(read_lines(spark, counts_path))
        totals = stored_counts.groupBy("app_id").agg(F.sum("clicks").alias("total"))
        write_tsv(totals, totals_path, ["app_id", "total"])
    write_lines(staged_report(spark, counts_path, totals_path), out_path, "json")
    return read_report(spark, out_path)


def _merge_into(target: str, stored_counts: DataFrame, stored_totals: DataFrame, lines: DataFrame,
                params: LogParams) -> None:
    """Write the stored counts and totals plus one log batch, from one scan of the batch."""
    work_root(lines.sparkSession)
    batch = logshare.attribute_counts(lines, params.key_index, params.attr_index).checkpoint(eager=True)
    counts, totals = checked_stored_lines(f"{target}/quarantine", stored_counts, stored_totals)
    base = stored.consistent_counts(counts)
    write_tsv(add_by_key(base, batch, ["app_id", "attr"], "clicks"), f"{target}/counts", ["app_id", "attr", "clicks"])
    base = stored.consistent_totals(totals)
    totals = batch.groupBy("app_id").agg(F.sum("clicks").alias("total"))
    write_tsv(add_by_key(base, totals, ["app_id"], "total"), f"{target}/totals", ["app_id", "total"])


def apply_batch(spark: SparkSession, store_dir: str, batch_id: str, stored_counts: DataFrame,
                stored_totals: DataFrame, lines: DataFrame, params: LogParams = LogParams(),
                report_path: str | None = None) -> str:
    """Merge one log batch into the counts and totals of a store, at most once.

    The first batch is added to ``stored_counts`` and ``stored_totals``, every
    later one to the state the store is in.  State ``n`` lies in
    ``<store_dir>/state=<n>``: ``counts``, ``totals``, the ``quarantine`` of
    stored lines left out (unparsable or conflicting) and, written last,
    ``batches``, the ids applied so far.  A state without a complete ``batches``
    is an interrupted attempt and is overwritten.  A batch applied before
    changes nothing.  One batch may be applied to a store at a time.  With
    ``report_path`` the refreshed report is written there.  Returns the folder
    of the current state.
    """
    if not batch_id or "/" in batch_id:
        raise ValueError("batch id must be a non-empty name without '/'")
    store_dir = store_dir.rstrip("/")
    n = 0
    while path_complete(spark, f"{store_dir}/state={n + 1}/batches"):
        n += 1
    current = f"{store_dir}/state={n}"
    applied = read_lines(spark, f"{current}/batches") if n else spark.createDataFrame([], "value string")
    if applied.where(F.col("value") == batch_id).isEmpty():
        if n:
            stored_counts, stored_totals = (read_lines(spark, f"{current}/{part}") for part in ("counts", "totals"))
        current = f"{store_dir}/state={n + 1}"
        _merge_into(current, stored_counts, stored_totals, lines, params)
        write_lines(applied.union(spark.createDataFrame([(batch_id,)], "value string")), f"{current}/batches")
    if report_path:
        write_lines(staged_report(spark, f"{current}/counts", f"{current}/totals"), report_path, "json")
    return current


def run_table_report(table: DataFrame, out_path: str, key: str = "app_id", attr: str = "device_model",
                     quarantine_path: str | None = None, dedup_key: str | None = None,
                     dedup_order: str | None = None) -> None:
    """Write the share report of a typed table; rows with a NULL key or attribute are quarantined.

    With ``dedup_key`` only the first delivery of each key (earliest
    ``dedup_order``) counts.
    """
    rows = first_deliveries(table, dedup_key, dedup_order) if dedup_key else table
    write_lines(share_report(rows, key, attr), out_path, "json")
    if quarantine_path:
        rows.filter(F.col(key).isNull() | F.col(attr).isNull()).write.mode("overwrite").parquet(quarantine_path)
