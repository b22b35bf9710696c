"""Remove byte strings that occur more than once in the corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts anywhere else
is removed, from all places.  Passages that share an anchor are compared by
sorting their suffixes: a multikey quicksort orders them to a shallow depth, and
blind tries order the groups that are still equal there.  The longest prefix that
a suffix shares with a neighbour shows how far its match reaches.  That end never
moves back as the start moves on, so a few starts per group are enough.

Odd input: NULL and empty texts have no bytes.  Repeated rows repeat each other
and lose all their bytes if they have at least ``LENGTH``.  An empty table gives
no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickshare.llm.fingerprints import text_blocks
from clickshare.llm.repeats import (
    Items, compare_by_anchor, identified, join_summary, repeated_runs, span_marks, window_span, with_spans)

LENGTH = 400
CONTEXT = 32
SHALLOW_DEPTH = 16
STEP = 8


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the common prefix of two strings."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differ.bit_length() + 7) // 8


class _Node:
    """A branching of a blind trie: the position it tests and a child for each byte there."""

    __slots__ = ("depth", "children")

    def __init__(self, depth: int, children: dict[int, _Node | list[int]]):
        self.depth, self.children = depth, children


def _byte(text: bytes, at: int) -> int:
    return text[at] if at < len(text) else -1


def blind_trie_order(texts: list[bytes], group: list[int]) -> list[int]:
    """Order the strings in ``group`` with a trie whose nodes keep only the position of a branching.

    A new string first descends blindly, by the bytes at those positions.  One
    comparison with a leaf found so tells where it really branches off.
    """
    root: _Node | list[int] = [group[0]]
    for new in group[1:]:
        text, node = texts[new], root
        while isinstance(node, _Node):
            node = node.children.get(_byte(text, node.depth)) or next(iter(node.children.values()))
        other = texts[node[0]]
        depth = common_prefix(text, other)
        if depth == len(text) == len(other):
            node.append(new)
            continue
        above, node = None, root
        while isinstance(node, _Node) and node.depth < depth:
            above, node = node, node.children[_byte(text, node.depth)]
        if isinstance(node, _Node) and node.depth == depth:
            node.children[_byte(text, depth)] = [new]
        else:
            branch = _Node(depth, {_byte(other, depth): node, _byte(text, depth): [new]})
            if above is None:
                root = branch
            else:
                above.children[_byte(text, above.depth)] = branch
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, _Node):
            stack += [node.children[b] for b in sorted(node.children, reverse=True)]
        else:
            order += node
    return order


def deep_shallow_order(texts: list[bytes]) -> list[int]:
    """Indices of the strings in sorted order: multikey quicksort first, blind tries below ``SHALLOW_DEPTH``."""
    order: list[int] = []
    stack = [(list(range(len(texts))), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            order += group
        elif depth >= SHALLOW_DEPTH:
            order += blind_trie_order(texts, group)
        else:
            pivot = texts[group[len(group) // 2]][depth: depth + STEP]
            less, same, more = [], [], []
            for i in group:
                part = texts[i][depth: depth + STEP]
                (same if part == pivot else less if part < pivot else more).append(i)
            stack += [(more, depth), (same, depth + STEP if len(pivot) == STEP else SHALLOW_DEPTH), (less, depth)]
    return order


def repeated_parts(passages: list[bytes], anchors: list[int], length: int = LENGTH) -> Iterator[tuple[int, int, int]]:
    """Parts of passages that belong to a string of ``length`` bytes found at the same anchor of another.

    Yields the passage's index and the start and end of a part, in bytes.
    """
    same: dict[tuple[bytes, int], list[int]] = {}
    for i, passage in enumerate(zip(passages, anchors)):
        same.setdefault(passage, []).append(i)
    texts = [text for text, _ in same]
    lead = [anchor for _, anchor in same]
    holders = list(same.values())
    open_ones = [i for i, held in enumerate(holders) if len(held) == 1]
    for held in holders:
        if len(held) > 1:
            yield from ((i, 0, len(passages[i])) for i in held)
    if len(texts) < 2 or not open_ones:
        return

    def match_ends(place: int) -> dict[int, int]:
        """Where the longest match that starts at ``place``, counted from the anchor, ends for each text."""
        there = [i for i in range(len(texts)) if 0 <= place + lead[i] < len(texts[i])]
        suffixes = [texts[i][place + lead[i]:] for i in there]
        order = deep_shallow_order(suffixes)
        shared = [0, *(common_prefix(suffixes[a], suffixes[b]) for a, b in zip(order, order[1:])), 0]
        return {there[k]: place + max(shared[n], shared[n + 1]) for n, k in enumerate(order)}

    low, high = -max(lead), max(len(t) - a for t, a in zip(texts, lead)) - length
    ends = {low: match_ends(low), high: match_ends(high)}
    stack = [(low, high, open_ones)]
    found: set[tuple[int, int, int]] = set()
    while stack:
        low, high, active = stack.pop()
        undecided = []
        for i in active:
            first, last = ends[low].get(i, low), ends[high].get(i)
            for place, end in ((low, first), (high, last)):
                if end is not None and end - place >= length:
                    found.add((i, place, end))
            # a start in between matters only if its match can end later than the first one's and is long enough
            reach = len(texts[i]) - lead[i] if last is None else last
            if high - low > 1 and reach > first and reach - low - 1 >= length:
                undecided.append(i)
        if undecided:
            middle = (low + high) // 2
            if middle not in ends:
                ends[middle] = match_ends(middle)
            stack += [(low, middle, undecided), (middle, high, undecided)]
    for i, place, end in found:
        yield holders[i][0], place + lead[i], end + lead[i]


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> Items:
    """The bytes of a block as items."""
    places = np.arange(len(data) + 1)
    return Items(places[:-1], places[1:], data, offsets)


def _repeated_in_groups(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys = table["key"].to_numpy()
    passages, anchors = table["passage"].to_pylist(), table["anchor"].to_pylist()
    edges = np.flatnonzero(np.diff(keys, prepend=keys[0] ^ 1, append=keys[-1] ^ 1)).tolist()
    found = [(a + i, start, end) for a, b in zip(edges, edges[1:])
             for i, start, end in repeated_parts(passages[a:b], anchors[a:b])]
    lines, starts, ends = np.array(found, dtype=np.int64).reshape(-1, 3).T
    return lines, starts, ends


def repeated_byte_spans(rows: DataFrame) -> DataFrame:
    """Spans of bytes (``row``, ``start``, ``end``) covered by strings that also start elsewhere."""
    runs, single = repeated_runs(rows, split_bytes, LENGTH, CONTEXT)
    again = join_summary(single, F.count(F.lit(1)).alias("n")).select(*window_span(LENGTH))
    return compare_by_anchor(runs, _repeated_in_groups).union(again)


def remove_repeated_bytes(documents: DataFrame) -> DataFrame:
    """Per document (``doc_id``, ``text``): ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``.

    ``kept`` is binary, as a cut can fall inside a character.
    """
    rows = identified(documents)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                n_rows = len(offsets) - 1
                gone = span_marks(batch.column("starts").slice(first, n_rows), batch.column("ends").slice(first, n_rows),
                                  offsets)
                kept, removed, spans = [], [], []
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    lost = gone[a:b]
                    kept.append(data[a:b][~lost].tobytes())
                    removed.append(int(lost.sum()))
                    spans.append(int((np.diff(lost.astype(np.int8), prepend=0) == 1).sum()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, n_rows), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()),
                     pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    counts = [T.StructField(name, T.LongType()) for name in ("n_bytes", "n_removed", "n_spans")]
    return with_spans(rows, repeated_byte_spans(rows)).mapInArrow(
        cut, T.StructType([rows.schema["doc_id"], *counts, T.StructField("kept", T.BinaryType())]))


def repeated_byte_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, how many are removed in how many spans, and a digest of the others."""
    kept = remove_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
