"""Find passages that occur more than once in a corpus.

Shared by the operators that remove repeated bytes and repeated words.  Texts are
sequences of items, and a window is ``length`` consecutive items of one text.
Every window has an anchor: of the runs of ``context`` items in it, the one with
the least hash.  Equal windows have equal anchors, so only windows whose anchor
occurs twice can repeat; in most texts those are few.  Their text is then dealt
out by anchor, and the caller compares what meets there.

Texts can also repeat themselves, some of them thousands of times in a row.  Where
only the first of equal windows matters, the later ones of the same text are found
before anything is dealt out, and only the first takes part.

Anchors that occur very often would gather too much text in one place.  Their
windows are dealt out by all their items instead, and only counts and minima meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickshare.llm.fingerprints import mix, prefix_hash, sliding_min, span_hash, text_blocks, window_starts

GROUP_RUNS = 20_000
BATCH_BYTES = 4 << 20
_PLACE_BITS = np.uint64(26)
STRETCH = 1 << 25  # places that are ranked together, with room for a window


class Items(NamedTuple):
    """The items of a block: where each starts and ends, its value, and each row's first item."""

    starts: np.ndarray
    ends: np.ndarray
    values: np.ndarray
    rows: np.ndarray


class Runs(NamedTuple):
    """Runs of consecutive windows with the same anchor: row, first and last window start, anchor and its hash."""

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    key: np.ndarray


Splitter = Callable[[np.ndarray, np.ndarray], Items]


def least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """Where the least of each ``width`` consecutive hashes stands; the first of those with equal upper bits."""
    found = []
    for at in range(0, len(hashes) - width + 1, STRETCH):
        part = hashes[at: at + STRETCH + width - 1]
        ranked = part >> _PLACE_BITS << _PLACE_BITS | np.arange(len(part), dtype=np.uint64)
        place = sliding_min(ranked, width) & np.uint64((1 << int(_PLACE_BITS)) - 1)
        found.append(place.astype(np.int64) + at)
    return np.concatenate(found)


def repeated_in_row(items: Items, length: int) -> np.ndarray:
    """Which windows of a block equal an earlier one of their own row."""
    starts, owner = window_starts(items.rows, length)
    hashes = span_hash(prefix_hash(items.values), starts, starts + length)
    later = np.ones(len(starts), dtype=bool)
    later[np.unique(hashes + mix(owner.astype(np.uint64)), return_index=True)[1]] = False
    return later


def anchored_runs(items: Items, length: int, context: int, once: bool = False) -> Runs:
    """All windows of a block as runs that share an anchor; with ``once`` only the first of equal windows in a row."""
    starts, owner = window_starts(items.rows, length)
    if once:
        fresh = ~repeated_in_row(items, length)
        starts, owner = starts[fresh], owner[fresh]
    if not len(starts):
        return Runs(*[np.zeros(0, dtype=np.int64)] * 5)
    places = np.arange(len(items.values) - context + 1)
    grams = span_hash(prefix_hash(items.values), places, places + context)
    anchor = least_places(grams, length - context + 1)[starts]
    change = np.flatnonzero((anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]) | (np.diff(starts) > 1)) + 1
    head, tail = np.append(0, change), np.append(change, len(starts)) - 1
    return Runs(owner[head], starts[head], starts[tail], anchor[head], grams[anchor[head]].view(np.int64))


def identified(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with a hash of both, by which results find their row again."""
    return documents.select("doc_id", "text").withColumn("row", F.xxhash64("doc_id", "text"))


def repeated_runs(rows: DataFrame, split: Splitter, length: int, context: int, once: bool = False) -> tuple[DataFrame, DataFrame]:
    """All windows whose anchor occurs twice or more, with what is needed to compare them.

    ``rows`` comes from :func:`identified`.  The first result has a row per run of
    windows: ``key``, ``row``, ``doc_id``, ``first`` (the item at which the run's
    first window starts), ``anchor`` (items from there to the anchor) and
    ``passage`` (the text of all its windows).

    The second has the windows of anchors in more than ``GROUP_RUNS`` runs, one per
    row: ``key`` is the hash of the whole window.  It leaves out windows of which
    the greater part occurs only once.

    With ``once``, windows that equal an earlier one of their own row are in neither.
    """
    stride = max(1, length // 25)

    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                runs = anchored_runs(split(data, offsets), length, context, once)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs.key), batch.column("row").take(pa.array(runs.row + first))], names=["key", "row"])

    def cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                items = split(data, offsets)
                runs = _listed(anchored_runs(items, length, context, once), batch.column("keys").slice(first, len(offsets) - 1))
                raw, ends = data.tobytes(), items.ends[runs.last + length - 1]
                passages = [raw[a:b] for a, b in zip(items.starts[runs.first].tolist(), ends.tolist())]
                yield _located(batch, runs.row + first, runs.key, runs.first - items.rows[runs.row],
                               anchor=pa.array(runs.anchor - runs.first, pa.int32()),
                               passage=pa.array(passages, pa.binary()))

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Groups of up to ``stride`` windows; the key is the hash of what such windows have in common."""
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                items = split(data, offsets)
                runs = _listed(anchored_runs(items, length, context, once), batch.column("keys").slice(first, len(offsets) - 1))
                count = runs.last - runs.first + 1
                run = np.repeat(np.arange(len(count)), count)
                begin = runs.first[run] + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
                sums = prefix_hash(items.values)
                whole = span_hash(sums, begin, begin + length).view(np.int64)
                group = (runs.anchor[run] - begin) // stride
                head = np.flatnonzero(np.diff(group, prepend=-1) | np.diff(run, prepend=-1))
                near = runs.anchor[run[head]] - group[head] * stride  # start of the group's last possible window
                common = span_hash(sums, near, near - stride + 1 + length).view(np.int64)
                listed = pa.ListArray.from_arrays(pa.array(np.append(head, len(run)), pa.int32()), pa.array(whole))
                yield _located(batch, runs.row[run[head]] + first, common, begin[head] - items.rows[runs.row[run[head]]],
                               hashes=listed)

    doc_id = rows.schema["doc_id"].dataType.simpleString()
    keys = rows.select("row", "text").mapInArrow(list_keys, "key long, row long")
    wanted = join_summary(keys, F.count(F.lit(1)).alias("n")).groupBy("row").agg(
        F.collect_set(F.when(F.col("n") <= GROUP_RUNS, F.col("key"))).alias("few"),
        F.collect_set(F.when(F.col("n") > GROUP_RUNS, F.col("key"))).alias("many"))
    few, many = (rows.join(wanted.where(F.size(c) > 0).select("row", F.col(c).alias("keys")), "row") for c in ("few", "many"))
    passages = few.mapInArrow(cut_passages, f"key long, row long, doc_id {doc_id}, first int, anchor int, passage binary")
    groups = many.mapInArrow(hash_windows, f"key long, row long, doc_id {doc_id}, first int, hashes array<long>")
    likely = join_summary(groups, F.count(F.lit(1)).alias("n")).drop("n")
    windows = likely.select("row", "doc_id", "first", F.posexplode("hashes").alias("step", "key")).select(
        "key", "row", "doc_id", (F.col("first") + F.col("step")).alias("first"))
    return passages, windows


def join_summary(windows: DataFrame, summary: Column) -> DataFrame:
    """The windows whose ``key`` occurs twice or more, with an aggregate over all that share it.

    The aggregated side is dealt out once more, so that both sides come to the join
    by exchange: adaptive execution can then split a frequent key over several tasks.
    """
    return windows.join(windows.groupBy("key").agg(summary, F.count(F.lit(1)).alias("_n")).where("_n > 1")
                        .repartition("key", "_n").drop("_n"), "key")


def _listed(runs: Runs, lists: pa.Array) -> Runs:
    """The runs whose key is in the list of their row."""
    sizes = np.diff(lists.offsets.to_numpy())
    listed = lists.flatten().to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    both = np.concatenate([listed, runs.key]) * np.int64(31) + np.concatenate([owner, runs.row])
    chosen = np.isin(both[len(listed):], both[: len(listed)])
    return Runs(*[values[chosen] for values in runs])


def _located(batch: pa.RecordBatch, rows: np.ndarray, key: np.ndarray, first: np.ndarray, **more: pa.Array) -> pa.RecordBatch:
    take = pa.array(rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(key), batch.column("row").take(take), batch.column("doc_id").take(take), pa.array(first, pa.int32()),
         *more.values()], names=["key", "row", "doc_id", "first", *more])


def compare_by_anchor(runs: DataFrame, compare: Callable[[pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> DataFrame:
    """Bring runs with the same anchor together and collect the spans that ``compare`` finds.

    ``compare`` gets whole groups, as many as fit a few megabytes, ordered by key.
    It returns line numbers and the start and end of a repeated span, in items from
    the run's first.
    """

    def work(table: pa.Table) -> pa.RecordBatch:
        line, start, end = compare(table)
        first = table["first"].to_numpy()[line]
        return pa.RecordBatch.from_arrays(
            [table["row"].take(pa.array(line)).combine_chunks(), pa.array(first + start, pa.int32()),
             pa.array(first + end, pa.int32())], names=["row", "start", "end"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                held.append(batch.slice(at, 2000))
                if sum(b.nbytes for b in held) < BATCH_BYTES:
                    continue
                table = pa.Table.from_batches(held)
                keys = table["key"].to_numpy()
                whole = int(np.searchsorted(keys, keys[-1]))  # the last group may go on
                if whole:
                    yield work(table.slice(0, whole).combine_chunks())
                    held = table.slice(whole).combine_chunks().to_batches()
        if held:
            yield work(pa.Table.from_batches(held).combine_chunks())

    return (runs.repartition("key").sortWithinPartitions("key", "doc_id", "first")
            .mapInArrow(gather, "row long, start int, end int"))


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """The documents with ``row`` and the ``starts`` and ``ends`` of their spans (NULL if none)."""
    listed = spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return (documents.join(listed, "row", "left")
            .withColumn("starts", F.col("spans.start")).withColumn("ends", F.col("spans.end")).drop("spans"))


def span_marks(starts: pa.Array, ends: pa.Array, rows: np.ndarray) -> np.ndarray:
    """Mark the items of a block that lie in a span; ``rows`` has each row's first item."""
    sizes = np.diff(starts.offsets.to_numpy()) if len(starts) else np.zeros(0, np.int64)
    base = np.repeat(rows[:-1], sizes)
    steps = np.bincount(base + starts.flatten().to_numpy(), minlength=rows[-1] + 1)
    steps = steps - np.bincount(base + ends.flatten().to_numpy(), minlength=rows[-1] + 1)
    return np.cumsum(steps)[: rows[-1]] > 0


def window_span(length: int) -> list[Column]:
    """Columns of the span of a single window."""
    return [F.col("row"), F.col("first").alias("start"), (F.col("first") + length).alias("end")]
