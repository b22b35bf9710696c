"""Remove word passages that occurred earlier in the corpus.

A window of ``WINDOW`` consecutive words is removed where the same words already
start earlier: in a document with a smaller id, or further up in the same one.
The windows' suffixes are split by variable-length prefixes: a few words for most
groups, all words of the window where a group would not fit in memory.  Each
group is a suffix tree, held as its sorted suffixes with the lengths of their
common prefixes.  Its internal nodes at least a window deep are the repeats; the
first leaf below such a node stays and the others go.  Windows that a document
repeats itself go before that, so a document has each window in a group only once.

Odd input: NULL and empty texts have no words.  Rows with the same id and text
stand at the same place, so neither is earlier and both stay; a NULL id comes
first.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickshare.llm.columns import keeps_columns
from clickshare.llm.fingerprints import covered, prefix_hash, span_hash, text_blocks, window_starts, word_spans
from clickshare.llm.repeats import (
    Items, compare_by_anchor, identified, join_summary, repeated_in_row, repeated_runs, span_marks, window_span, with_spans)

WINDOW = 20
CONTEXT = 6


def split_words(data: np.ndarray, offsets: np.ndarray) -> Items:
    """The words of a block as items."""
    starts, ends, rows = word_spans(data, offsets)
    return Items(starts, ends, span_hash(prefix_hash(data), starts, ends), rows)


def suffix_tree(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leaves in order and the depth of the node between each two neighbours.

    ``suffixes`` has a line of word codes per suffix.  The pair describes the whole
    tree: its internal nodes are the intervals of leaves with a common depth.
    """
    order = np.lexsort(suffixes.T[::-1])
    ordered = suffixes[order]
    differ = ordered[1:] != ordered[:-1]
    return order, np.where(differ.any(axis=1), differ.argmax(axis=1), suffixes.shape[1])


def deep_nodes(depths: np.ndarray, least: int) -> np.ndarray:
    """Number of the highest node at least ``least`` deep that each ordered leaf hangs from."""
    return np.concatenate([[0], np.cumsum(depths < least)])


def _later_windows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of windows whose words also stand at an earlier place, from the deep nodes of the suffix tree."""
    passages = table["passage"].combine_chunks()
    found = []
    for first, data, offsets in text_blocks(passages.cast(pa.string())):
        words = split_words(data, offsets)
        found.append((first, words))
    values = np.concatenate([w.values for _, w in found])
    counts = np.concatenate([np.diff(w.rows) for _, w in found])
    rows = np.concatenate([[0], np.cumsum(counts)])
    begin, line = window_starts(rows, WINDOW)
    codes = np.unique(values, return_inverse=True)[1].astype(np.int32)
    order, depths = suffix_tree(np.lib.stride_tricks.sliding_window_view(codes, WINDOW)[begin])
    node = np.empty(len(order), dtype=np.int64)
    node[order] = deep_nodes(depths, WINDOW)
    place = np.stack([_ranks(table["doc_id"])[line], table["first"].to_numpy()[line] + begin - rows[line]])
    by_node = np.lexsort((place[1], place[0], node))
    head = np.append(True, node[by_node][1:] != node[by_node][:-1])
    earliest = place[:, by_node[head]]
    later = np.flatnonzero((place != earliest[:, node]).any(axis=0))
    # windows that follow each other give one span
    breaks = (np.diff(later) > 1) | (np.diff(line[later]) > 0)
    head, tail = later[np.append(True, breaks)[: len(later)]], later[np.append(breaks, True)[: len(later)]]
    return line[head], begin[head] - rows[line[head]], begin[tail] - rows[line[tail]] + WINDOW


def _ranks(column: pa.ChunkedArray) -> np.ndarray:
    """Order of document ids, NULL first."""
    ids = column.combine_chunks()
    missing = ids.is_null().to_numpy(zero_copy_only=False)
    ranks = np.unique(ids.fill_null(0).to_numpy(zero_copy_only=False), return_inverse=True)[1] + 1
    return np.where(missing, 0, ranks)


def repeated_word_spans(rows: DataFrame) -> DataFrame:
    """Spans of words (``row``, ``start``, ``end``) that repeat an earlier window of another row."""
    runs, single = repeated_runs(rows, split_words, WINDOW, CONTEXT, once=True)
    place = F.struct("doc_id", "first")
    repeated = join_summary(single, F.min(place).alias("earliest"))
    later = repeated.where(~place.eqNullSafe(F.col("earliest"))).select(*window_span(WINDOW))
    return compare_by_anchor(runs, _later_windows).union(later)


@keeps_columns
def remove_repeated_words(documents: DataFrame) -> DataFrame:
    """The documents without passages that occurred earlier; columns stay, ``n_chars`` follows the text.

    A removed word goes with the white space after it.  Documents of which nothing
    is left are dropped, and so are those that had no words.
    """
    rows = documents.withColumn("row", F.xxhash64("doc_id", "text"))
    marked = with_spans(rows, repeated_word_spans(identified(documents)))
    position = marked.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[str | None] = []
            for _, data, offsets, words, gone in _marked_blocks(batch):
                raw = data.tobytes()
                for row in range(len(offsets) - 1):
                    a, b = words.rows[row], words.rows[row + 1]
                    lost = gone[a:b]
                    if lost.all():
                        texts.append(None)
                        continue
                    edges = np.append(np.append(offsets[row], words.starts[a + 1: b]), offsets[row + 1])
                    turns = np.flatnonzero(np.diff(np.concatenate([[1], lost, [1]]).astype(np.int8)))
                    texts.append(b"".join(raw[edges[x]: edges[y]] for x, y in zip(turns[::2], turns[1::2])).decode())
            columns = batch.columns
            columns[position] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    left = marked.mapInArrow(cut, marked.schema).where("text IS NOT NULL")
    if "n_chars" in documents.columns:
        left = left.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return left.select(*[F.col(f"`{c}`") for c in documents.columns])


def _marked_blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, Items, np.ndarray]]:
    for first, data, offsets in text_blocks(batch.column(batch.schema.get_field_index("text"))):
        words = split_words(data, offsets)
        spans = [batch.column(batch.schema.get_field_index(c)).slice(first, len(offsets) - 1) for c in ("starts", "ends")]
        own = window_starts(words.rows, WINDOW)[0][repeated_in_row(words, WINDOW)]
        gone = span_marks(*spans, words.rows) | covered(own, own + WINDOW, words.rows[-1])
        yield first, data, offsets, words, gone


def repeated_word_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many are removed, and a digest of the others."""
    rows = identified(spark.read.parquet(f"{folder}/documents.parquet"))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets, words, gone in _marked_blocks(batch):
                raw, digests, removed = data.tobytes(), [], []
                starts, ends = words.starts.tolist(), words.ends.tolist()
                for a, b in zip(words.rows[:-1].tolist(), words.rows[1:].tolist()):
                    kept = np.flatnonzero(~gone[a:b]) + a
                    removed.append(b - a - len(kept))
                    digests.append(hashlib.sha256(b" ".join([raw[starts[i]: ends[i]] for i in kept.tolist()])).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(digests)), pa.array(np.diff(words.rows), pa.int64()),
                     pa.array(removed, pa.int64()), pa.array(digests)],
                    names=["doc_id", "n_words", "n_removed", "kept_sha256"])

    return with_spans(rows, repeated_word_spans(rows)).mapInArrow(report, T.StructType([
        rows.schema["doc_id"], T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
        T.StructField("kept_sha256", T.StringType())]))
