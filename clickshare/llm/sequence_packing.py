"""Pack tokenized documents into training sequences along a space-filling curve.

Each document becomes a hashed bag of words, projected to three dimensions and
placed on a Hilbert curve, so that documents with like words get near keys.  The
curve is cut into ranges of about equal text.  Within a range documents stand in
key order and fill one sequence after another, cut wherever a sequence is full.
What is left at the end of a range becomes sequences whose lengths are powers of
two, which need no padding.

Odd input: NULL and empty texts consist of the closing token alone.  Repeated
rows are packed one by one, next to each other.  Very long documents run through
many sequences.  An empty table gives no pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from clickshare.llm.fingerprints import mix, per_row, prefix_hash, span_hash, text_blocks, word_spans

SEQUENCE_TOKENS = 4096
CLOSING_TOKEN = 2
RANGE_BYTES = 8 << 20
DIMENSIONS, BITS = 3, 5
CELLS = 1 << (DIMENSIONS * BITS)
FINE_BITS = 10
KNOWN_WORDS = 1 << 21

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32
_LETTER, _SIGN = 1, 2
_CLASS = np.zeros(256, dtype=np.uint8)
_CLASS[ord("a"): ord("z") + 1] = _CLASS[ord("A"): ord("Z") + 1] = _LETTER
_CLASS[list(b"\"#$%&()*+,-./:;=?@[]^_`{}~!")] = _SIGN


class WordTokenizer:
    """Tokenize blocks of text, each distinct piece of a word only once.

    Right for tokenizers that drop white space, ignore case and never join a
    letter with a punctuation mark.  Texts with ``<|`` keep their case, as they
    may hold special tokens.  At most ``KNOWN_WORDS`` pieces are remembered.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.starts = np.zeros(0, dtype=np.int64)
        self.lengths = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint16)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Remember the ids of new pieces, given with their ascending hashes."""
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        lengths = np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(words))
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.ids = np.concatenate([self.ids, np.array(found.ids, dtype=np.uint16)])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all rows of a block, and the index at which each row's ids start."""
        if b"<|" not in data.tobytes():
            data = _LOWER[data]
        starts, ends, _ = word_spans(data, offsets)
        kind = _CLASS[data]
        inner = np.flatnonzero(kind[1:] + kind[:-1] == _LETTER + _SIGN) + 1
        inner = np.setdiff1d(inner, starts, assume_unique=True)
        inner = inner[(kind[inner] > 0) & (kind[inner - 1] > 0)]
        starts, ends = np.sort(np.concatenate([starts, inner])), np.sort(np.concatenate([ends, inner]))
        hashes = span_hash(prefix_hash(data), starts, ends)
        unique, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(unique) > KNOWN_WORDS:
            self.forget()
        known = np.append(self.hashes, np.uint64(0))[np.searchsorted(self.hashes, unique)] == unique
        if not known.all():
            new, raw = first[~known], data.tobytes()
            words = [raw[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist())]
            self.learn(unique[~known], words)
        at = np.searchsorted(self.hashes, unique)
        begin, length = self.starts[at][inverse], self.lengths[at][inverse]
        total = np.concatenate([[0], np.cumsum(length)])
        index = np.arange(total[-1]) + np.repeat(begin - total[:-1], length)
        return self.ids[index], total[np.searchsorted(starts, offsets)]


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of points with ``bits``-bit integer coordinates, a row each."""
    x = points.T.astype(np.int64).copy()
    level = 1 << (bits - 1)
    while level > 1:  # undo the rotations from the coarsest cell to the finest
        low = level - 1
        for i in range(len(x)):
            high = (x[i] & level) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        turn ^= np.where(x[-1] & level, level - 1, 0)
        level >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for axis in x:
            key = key << 1 | axis >> bit & 1
    return key


def curve_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hilbert key of each row of a block: hashed words vote for a direction in each dimension."""
    starts, ends, rows = word_spans(data, offsets)
    hashes = span_hash(prefix_hash(_LOWER[data]), starts, ends)
    count = np.maximum(np.diff(rows), 1)
    points = np.empty((len(count), DIMENSIONS), dtype=np.int64)
    for i in range(DIMENSIONS):
        votes = ((mix(hashes + np.uint64(i)) & np.uint64(1)).astype(np.int64) * 2) - 1
        lean = per_row(votes, rows) / count
        points[:, i] = np.clip((np.tanh(3 * lean) + 1) / 2 * (1 << FINE_BITS), 0, (1 << FINE_BITS) - 1)
    return hilbert_key(points, FINE_BITS)


def curve_ranges(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Cut the curve into ranges of about ``RANGE_BYTES`` of text.

    Returns, for each of the curve's ``CELLS`` cells, its range and over how many
    ranges its documents spread: more than one if the cell alone is too large.
    """

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS)
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                cells = curve_keys(data, offsets) >> (DIMENSIONS * (FINE_BITS - BITS))
                total += np.bincount(cells, weights=np.diff(offsets) + 1, minlength=CELLS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used].astype(np.int64))],
                                         names=["cell", "bytes"])

    weights = np.zeros(CELLS, dtype=np.int64)
    for cell, size in (documents.select("text").mapInArrow(weigh, "cell long, bytes long")
                       .groupBy("cell").agg(F.sum("bytes")).collect()):  # at most CELLS rows
        weights[cell] = size
    spread = np.maximum(-(-weights // RANGE_BYTES), 1)
    ranges, number, filled = np.zeros(CELLS, dtype=np.int64), 0, 0
    for cell, size in enumerate(weights.tolist()):
        if filled and filled + size > RANGE_BYTES:
            number, filled = number + 1, 0
        ranges[cell] = number
        filled += size
        if spread[cell] > 1:
            number, filled = number + int(spread[cell]), 0
    return ranges, spread


def tokenize_documents(documents: DataFrame, tokenizer_path: str, ranges: np.ndarray, spread: np.ndarray) -> DataFrame:
    """Each document's ids (two bytes each), its curve key and its range."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                ids, bounds = tokenizer.encode(data, offsets)
                ids = np.insert(ids, bounds[1:], CLOSING_TOKEN)
                bounds = bounds + np.arange(len(bounds))
                keys = curve_keys(data, offsets)
                cells = keys >> (DIMENSIONS * (FINE_BITS - BITS))
                content = span_hash(prefix_hash(data), offsets[:-1], offsets[1:])
                part = ranges[cells] + (mix(content + np.arange(first, first + len(keys)).astype(np.uint64))
                                        % spread[cells].astype(np.uint64)).astype(np.int64)
                packed = pa.Array.from_buffers(pa.large_binary(), len(keys), [
                    None, pa.py_buffer(bounds * 2), pa.py_buffer(np.ascontiguousarray(ids))]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(keys)), pa.array(part), pa.array(keys), packed],
                    names=["doc_id", "range", "key", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, T.StructType([
        documents.schema["doc_id"], T.StructField("range", T.LongType()), T.StructField("key", T.LongType()),
        T.StructField("ids", T.BinaryType())]))


class _Packer:
    """Fills the sequences of one range after another; holds no more than one open sequence."""

    def __init__(self, length: int):
        self.length, self.range, self.number, self.open, self.filled = length, None, 0, [], 0
        self.pieces: list[tuple] = []

    def close(self, size: int) -> None:
        """Make the first ``size`` tokens of the open pieces a sequence."""
        offset, rest = 0, []
        for doc, start, ids, total in self.open:
            taken = ids[: size - offset]
            if len(taken):
                self.pieces.append((doc, start, len(taken), taken.astype("<u4").tobytes(), total,
                                    (self.range << 32) + self.number, offset))
                offset += len(taken)
            if len(taken) < len(ids):
                rest.append((doc, start + len(taken), ids[len(taken):], total))
        self.open, self.filled, self.number = rest, self.filled - size, self.number + 1

    def finish(self) -> None:
        """Turn the rest of a range into sequences whose lengths are powers of two."""
        while self.filled:
            self.close(1 << (self.filled.bit_length() - 1))

    def add(self, part: int, doc: int | None, ids: np.ndarray) -> None:
        if part != self.range:
            self.finish()
            self.range, self.number = part, 0
        start = 0
        while start < len(ids):
            piece = ids[start: start + self.length - self.filled]
            self.open.append((doc, start, piece, len(ids)))
            self.filled += len(piece)
            start += len(piece)
            if self.filled == self.length:
                self.close(self.length)


PIECE_FIELDS = {"start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64(),
                "sequence_id": pa.int64(), "offset": pa.int64()}


def pack_documents(documents: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens; one row per piece of a document.

    A piece has its document's ``doc_id`` and ``doc_tokens``, where it ``start``s
    there, its ``length``, its ``ids`` (little-endian, four bytes each), and its
    ``offset`` in sequence ``sequence_id``.  ``length`` must be a power of two.
    """
    tokenized = tokenize_documents(documents, tokenizer_path, *curve_ranges(documents))
    by_range = tokenized.repartition("range").sortWithinPartitions("range", "key", "doc_id", "ids")
    kind = documents.schema["doc_id"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(length)

        def packed() -> pa.RecordBatch:
            columns = list(zip(*packer.pieces)) or [[]] * (1 + len(PIECE_FIELDS))
            packer.pieces = []
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], id_type), *[pa.array(c, t) for c, t in zip(columns[1:], PIECE_FIELDS.values())]],
                names=["doc_id", *PIECE_FIELDS])

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            parts = zip(batch.column("range").to_pylist(), batch.column("doc_id").to_pylist(), batch.column("ids"))
            for part, doc, ids in parts:
                packer.add(part, doc, np.frombuffer(ids.as_buffer(), dtype=np.uint16))
                if len(packer.pieces) >= 1000:
                    yield packed()
        packer.finish()
        yield packed()

    return by_range.mapInArrow(pack, T.StructType([kind, *[
        T.StructField(name, T.BinaryType() if name == "ids" else T.LongType()) for name in PIECE_FIELDS]]))


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document is packed, with a checksum of its ids."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    pieces = pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
