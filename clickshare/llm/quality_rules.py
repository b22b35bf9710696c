"""Rule-based quality filter: hard limits and a likelihood ratio of n-grams.

Every document gets a few counts that betray junk, and a score: the mean over
its byte trigrams of ``log p_target - log p_corpus``.  Both distributions are
multinomials over hashed trigrams; ``p_target`` comes from trusted documents,
``p_corpus`` from the whole corpus.  A document stays if it passes the hard
limits and scores at least a fixed threshold, so reruns agree.

Odd input: NULL and empty texts have no words and fail the hard limits.
Repeated rows are judged one by one, with the same result.  Without trusted
documents the score is 0 for all, which passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from clickshare.llm.columns import keeps_columns
from clickshare.llm.fingerprints import (
    IS_WORD, per_row, prefix_hash, repeated_words, repeats, span_hash, text_blocks, word_spans)

BUCKETS, SLICES = 1 << 16, 64
THRESHOLD = -0.5
SMOOTHING = 20.0
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True

RULE_FIELDS = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
               "n_repeat_words": pa.int64(), "score": pa.float64(), "base_failed": pa.bool_(), "kept": pa.bool_()}


def trigram_buckets(data: np.ndarray) -> np.ndarray:
    """Hash bucket of the byte trigram at each position (two fewer than bytes)."""
    wide = data.astype(np.uint32)
    grams = wide[:-2] << np.uint32(16) | wide[1:-1] << np.uint32(8) | wide[2:]
    return (grams * np.uint32(2654435761)) >> np.uint32(16)


def _trigram_rows(offsets: np.ndarray) -> np.ndarray:
    return np.minimum(offsets, max(int(offsets[-1]) - 2, 0))


def trigram_counts(texts: DataFrame) -> np.ndarray:
    """How many trigrams of all ``text`` fall into each hash bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column("text")):
                if len(data) < 3:
                    continue
                within = np.ones(len(data), dtype=bool)  # trigrams that do not run into the next row
                ends = offsets[offsets > 0]
                within[ends - 1] = within[np.maximum(ends - 2, 0)] = False
                counts += np.bincount(trigram_buckets(data)[within[:-2]], minlength=BUCKETS)
        yield _slices(dict(enumerate(counts.reshape(SLICES, -1))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(*[batch.column(c).to_pylist() for c in ("slice", "counts")]):
                sums[number] = sums.get(number, 0) + np.frombuffer(counts, np.int64)
        yield _slices(sums)

    kind = "slice int, counts binary"
    counts = np.zeros((SLICES, BUCKETS // SLICES))
    for number, part in texts.select("text").mapInArrow(count, kind).repartition("slice").mapInArrow(add, kind).collect():
        counts[number] += np.frombuffer(part, np.int64)
    return counts.ravel()


def _slices(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Slices of the table of counts by their numbers."""
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int32()), pa.array([x.tobytes() for x in counts.values()], pa.binary())],
                                      names=["slice", "counts"])


def ngram_log_ratio(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """``log p_target - log p_corpus`` of each hash bucket, counted over all trusted and over all documents."""
    good = labels.where("quality = 1").select("doc_id").hint("merge")  # labels grow with the corpus
    corpus, target = trigram_counts(documents), trigram_counts(documents.join(good, "doc_id", "left_semi"))
    if not target.sum():
        return np.zeros(BUCKETS)
    base = (corpus + 1) / (corpus.sum() + BUCKETS)
    return np.log((target + SMOOTHING * base) / (target.sum() + SMOOTHING)) - np.log(base)


def _measure(data: np.ndarray, offsets: np.ndarray, ratio: np.ndarray) -> list[np.ndarray]:
    """The counts and the score of each row of a block."""
    starts, ends, rows = word_spans(data, offsets)
    n_words = np.diff(rows)
    word_chars = per_row(IS_WORD[data] & ((data & 0xC0) != 0x80), offsets)
    sums = prefix_hash(data)
    breaks = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    line_from, line_to = breaks[:-1], breaks[1:]
    line_end = line_to - ((data[line_to - 1] == 10) if len(line_to) else 0)
    has_word = np.searchsorted(starts, line_from) < np.searchsorted(starts, line_end)
    line_from, line_end = line_from[has_word], line_end[has_word]
    line_rows = np.searchsorted(offsets, line_from, side="right") - 1
    earlier, _ = repeats(line_rows, span_hash(sums, line_from, line_end))
    n_dup_lines = np.bincount(line_rows[earlier], minlength=len(n_words))
    n_repeat = repeated_words(span_hash(sums, starts, ends), rows, REPEAT_WINDOW)
    if len(data) < 3:
        score = np.zeros(len(n_words))
    else:
        total = np.concatenate([[0.0], np.cumsum(ratio[trigram_buckets(data)])])
        last = np.maximum(offsets[1:] - 2, offsets[:-1])
        span = _trigram_rows(last), _trigram_rows(offsets[:-1])
        score = (total[span[0]] - total[span[1]]) / np.maximum(last - offsets[:-1], 1)
    return [n_words, word_chars, per_row(_IS_SYMBOL[data], offsets), n_dup_lines, n_repeat, score]


def judge(documents: DataFrame, log_ratio: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """The documents with the values of ``RULE_FIELDS`` in a struct named ``quality_rules``."""
    names = documents.columns
    position = names.index("text")
    fields = [pa.field(name, kind) for name, kind in RULE_FIELDS.items()]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_measure(data, offsets, log_ratio) for _, data, offsets in text_blocks(batch.column(position))]
            if not parts:
                continue
            n_words, word_chars, n_symbols, n_dup, n_repeat, mean = (np.concatenate(x) for x in zip(*parts))
            failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)
            columns = [n_words, word_chars, n_symbols, n_dup, n_repeat, mean, failed, ~failed & (mean >= threshold)]
            rules = pa.StructArray.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, fields)], fields=fields)
            yield pa.RecordBatch.from_arrays([*batch.columns, rules], names=[*names, "quality_rules"])

    rules = T.StructType([T.StructField(f.name, from_arrow_type(f.type)) for f in fields])
    return documents.mapInArrow(score, T.StructType([*documents.schema.fields, T.StructField("quality_rules", rules)]))


def apply_quality_rules(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Judge every document; trusted text is that of documents which ``labels`` marks as good."""
    return judge(documents, ngram_log_ratio(documents, labels), threshold)


@keeps_columns
def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the rules; columns stay."""
    return apply_quality_rules(documents, labels).where("quality_rules.kept").drop("quality_rules")


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document with its counts, its score and whether it is kept."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    judged = apply_quality_rules(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return judged.select("doc_id", "quality_rules.*")
