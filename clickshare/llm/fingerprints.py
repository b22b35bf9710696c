"""Word spans and sequence fingerprints over Arrow text batches.

The functions work on a block: the UTF-8 bytes of some rows laid end to end,
with the offset at which each row starts.  NumPy then handles all rows of a
block at once.  A fingerprint is a polynomial hash modulo 2**64 with a final
mix; with prefix sums, that of any span costs two look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False

_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for i, factor in enumerate((_BASE, _INVERSE)):
            table = np.full(size, factor, dtype=np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_hash` reads; ``values`` are bytes or 64-bit hashes."""
    if values.dtype == np.uint8:
        values = _BYTE_VALUES[values]
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_tables(len(values) + 1)[0][: len(values)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the spans ``[starts, ends)``, equal for equal content at any place."""
    return mix((sums[ends] - sums[starts]) * _power_tables(len(sums))[1][starts])


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of about ``limit`` bytes; NULL reads as empty.

    Yields the first row, the bytes and the row offsets (one more than rows).
    A row is never cut: one longer than the limit is a block of its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs of bytes other than ASCII white space) of a block.

    Returns their starts, their ends and, for each row, the index of its first
    word (one entry more than rows).  Words never cross rows.
    """
    inside = IS_WORD[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[heads] = inside[heads]
    finishes[tails] = inside[tails]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets)


def per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each row of a block."""
    sums = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def window_starts(row_offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows of ``length`` items that lie within one row, and their rows."""
    counts = np.maximum(np.diff(row_offsets) - length + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return row_offsets[:-1][rows] + within, rows


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Mark the items of a sequence that lie in at least one span."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps)[:size] > 0


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    span, out = 1, values
    while span < width:
        step = min(span, width - span)
        out = np.minimum(out[:-step], out[step:])
        span += step
    return out


def repeats(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal an earlier one of their row, and which equal any other."""
    order = np.lexsort((hashes, rows))
    same = np.zeros(len(order) + 1, dtype=bool)
    same[1:-1] = (rows[order][1:] == rows[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    earlier, other = np.zeros(len(order), dtype=bool), np.zeros(len(order), dtype=bool)
    earlier[order], other[order] = same[:-1], same[:-1] | same[1:]
    return earlier, other


def repeated_words(words: np.ndarray, row_offsets: np.ndarray, length: int) -> np.ndarray:
    """Per row, the words that lie in a window of ``length`` words found twice or more in the row."""
    sums = prefix_hash(words)
    begin, owner = window_starts(row_offsets, length)
    _, other = repeats(owner, span_hash(sums, begin, begin + length))
    return per_row(covered(begin[other], begin[other] + length, len(words)), row_offsets)
