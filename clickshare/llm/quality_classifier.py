"""Quality classifier learnt from good examples and unlabelled text only.

Positive-unlabelled learning: trusted good documents are the positives, the
whole corpus is the unlabelled set, and no bad example is needed.  A linear
model over text features, among them how usual a text's letters are in the
corpus, minimises the non-negative unbiased risk

    prior * R_p(+1) + max(0, R_u(-1) - prior * R_p(-1))

with squared loss.  That risk depends on the data only through means and
second moments, so one distributed pass over all documents gives it exactly
and the driver solves a problem of ``WIDTH`` unknowns.  The class prior is
estimated from a second pass by the best score threshold: the least ratio of
unlabelled to positive documents above it.

Odd input: NULL and empty texts have no features and get the model's base
score.  Repeated rows get equal scores.  Without positives every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickshare.llm.array_sums import array_sum
from clickshare.llm.fingerprints import prefix_hash, repeated_words, span_hash, text_blocks, word_spans

FEATURES = 128
WIDTH = FEATURES + 3
LETTER_BUCKETS = 1 << 16
POSITIVES = 20_000
BINS = 400
RIDGE = 1e-4
DECISION = 0.3

#: Bytes by kind: capitals, small letters (with all non-ASCII text) and digits fall together.
_KIND = np.arange(256, dtype=np.uint32)
_KIND[128:] = _KIND[ord("a"): ord("z") + 1] = ord("a")
_KIND[ord("A"): ord("Z") + 1] = ord("A")
_KIND[ord("0"): ord("9") + 1] = ord("0")


#: Bytes as small letters; 0 for all that are neither ASCII letters nor part of other characters.
_LETTER = np.zeros(256, dtype=np.uint32)
_LETTER[128:] = np.arange(128, 256)
_LETTER[ord("A"): ord("Z") + 1] = _LETTER[ord("a"): ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)


class QualityModel(NamedTuple):
    """Weights of the features, and how usual the letter trigrams of each hash bucket are."""

    weights: np.ndarray
    letters: np.ndarray


def letter_trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all trigrams of letters within the rows of a block, and their rows."""
    letters, rows = _LETTER[data], np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    inside = np.flatnonzero((a > 0) & (b > 0) & (c > 0) & (rows[:-2] == rows[2:]))
    grams = a[inside] << np.uint32(16) | b[inside] << np.uint32(8) | c[inside]
    return (grams * np.uint32(2654435761)) >> np.uint32(16), rows[inside]


def letter_likelihoods(documents: DataFrame) -> np.ndarray:
    """Log probability of the letter trigrams in each hash bucket over all ``text``, less its mean over the corpus."""

    def count(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(LETTER_BUCKETS, dtype=np.int64)
        for _, data, offsets in text_blocks(batch.column("text")):
            if len(data) > 2:
                counts += np.bincount(letter_trigrams(data, offsets)[0], minlength=LETTER_BUCKETS)
        return counts

    counts = array_sum(documents.select("text"), count, np.int64)
    if not counts.sum():
        return np.zeros(LETTER_BUCKETS)
    likelihood = np.log((counts + 1) / (counts.sum() + LETTER_BUCKETS))
    return likelihood - np.average(likelihood, weights=counts)


def text_features(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Features of each text, one line per text.

    Square roots of the shares of hashed byte-kind trigrams, the mean of
    ``letters`` over the letter trigrams, the share of words in repeated
    eight-word windows, and a constant.
    """
    n_rows = len(offsets) - 1
    out = np.zeros((n_rows, WIDTH))
    out[:, -1] = 1
    starts, ends, words = word_spans(data, offsets)
    repeated = repeated_words(span_hash(prefix_hash(data), starts, ends), words, 8)
    out[:, -2] = repeated / np.maximum(np.diff(words), 1)
    kinds = _KIND[data]
    if len(kinds) < 3:
        return out
    buckets, owner = letter_trigrams(data, offsets)
    out[:, -3] = np.bincount(owner, letters[buckets], n_rows) / np.maximum(np.bincount(owner, minlength=n_rows), 1)
    grams = ((kinds[:-2] << np.uint32(16) | kinds[1:-1] << np.uint32(8) | kinds[2:]) * np.uint32(2654435761))
    rows = np.repeat(np.arange(n_rows, dtype=np.int64), np.diff(offsets))
    inside = rows[:-2] == rows[2:]
    cells = rows[:-2] * FEATURES + (grams >> np.uint32(25)).astype(np.int64)
    counts = np.bincount(cells[inside], minlength=n_rows * FEATURES).reshape(n_rows, FEATURES)
    out[:, :FEATURES] = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    return out


def _featured(batch: pa.RecordBatch, ids: np.ndarray, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature blocks of a batch and which of their documents are among ``ids``."""
    wanted = np.isin(batch.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False), ids)
    for first, data, offsets in text_blocks(batch.column("text")):
        yield text_features(data, offsets, letters), wanted[first: first + len(offsets) - 1]


def _sums(documents: DataFrame, ids: np.ndarray, letters: np.ndarray, size: int,
          add: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Add up ``add(features)``, ``size`` numbers, over all documents and over those in ``ids``."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        everyone, positive = np.zeros(size), np.zeros(size)
        for batch in batches:
            for x, wanted in _featured(batch, ids, letters):
                everyone += add(x)
                positive += add(x[wanted])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(everyone), pa.array(positive)],
                                         names=["cell", "everyone", "positive"])

    rows = (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(partial, "cell long, everyone double, positive double")
            .groupBy("cell").agg(F.sum("everyone"), F.sum("positive")).collect())  # ``size`` rows
    out = np.zeros((2, size))
    for cell, everyone, positive in rows:
        out[:, cell] = everyone, positive
    return out[0], out[1]


def estimate_prior(unlabelled: np.ndarray, positive: np.ndarray) -> float:
    """Share of positives in the unlabelled set, from histograms of scores by ascending bin."""
    n_u, n_p = unlabelled.sum(), positive.sum()
    above_u, above_p = (np.cumsum(x[::-1]) / x.sum() for x in (unlabelled, positive))
    usable = above_p >= 0.1
    slack = (np.sqrt(np.log(40) / (2 * n_u)) + np.sqrt(np.log(40) / (2 * n_p))) / above_p[usable]
    ratio = above_u[usable] / above_p[usable]
    return float(np.clip(ratio[np.argmin(ratio + slack)], 0.01, 0.99))


def minimise_risk(moments_u: np.ndarray, moments_p: np.ndarray, prior: float, steps: int = 300) -> np.ndarray:
    """Weights of least non-negative risk, from the second moments of both sets.

    The constant feature makes the last column of the moments the means.
    """
    scale = np.linalg.inv(moments_u + RIDGE * np.eye(len(moments_u)))
    mean_u, mean_p = moments_u[:, -1], moments_p[:, -1]
    weights = np.zeros(len(moments_u))
    for _ in range(steps):
        negative = (weights @ moments_u @ weights + 2 * weights @ mean_u + 1
                    - prior * (weights @ moments_p @ weights + 2 * weights @ mean_p + 1))
        slope_n = moments_u @ weights + mean_u - prior * (moments_p @ weights + mean_p)
        slope_p = prior * (moments_p @ weights - mean_p)
        slope = slope_n + slope_p if negative >= 0 else -slope_n
        weights -= 0.1 * scale @ (slope + RIDGE * weights)
    return weights


def fit_quality_model(documents: DataFrame, positives: DataFrame, limit: int = POSITIVES) -> QualityModel:
    """Fit the model on ``positives`` (a ``doc_id`` column) against all ``documents``.

    At most ``limit`` positives are used, those with the least hash; a third of
    them serves the prior only.  The unlabelled side covers every document.
    """
    chosen = (positives.select("doc_id").where("doc_id IS NOT NULL").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).collect())
    ids = np.array([r[0] for r in chosen], dtype=np.int64)
    for_prior, for_risk = np.sort(ids[::3]), np.sort(np.delete(ids, np.s_[::3]))
    letters = letter_likelihoods(documents)
    everyone, positive = _sums(documents, for_risk, letters, WIDTH * WIDTH, lambda x: np.einsum("ij,ik->jk", x, x).ravel())
    if not positive[-1]:
        return QualityModel(np.zeros(WIDTH), letters)
    moments_u = everyone.reshape(WIDTH, WIDTH) / everyone[-1]
    moments_p = positive.reshape(WIDTH, WIDTH) / positive[-1]
    first = minimise_risk(moments_u, moments_p, 0.5)

    def histogram(x: np.ndarray) -> np.ndarray:
        return np.bincount((probability(np.einsum("ij,j->i", x, first)) * (BINS - 1)).astype(int), minlength=BINS).astype(float)

    unlabelled, trusted = _sums(documents, for_prior, letters, BINS, histogram)
    prior = estimate_prior(unlabelled, trusted) if trusted.sum() else 0.5
    return QualityModel(minimise_risk(moments_u, moments_p, prior), letters)


def probability(margin: np.ndarray) -> np.ndarray:
    """A margin between -1 (bad) and 1 (good) as a probability of being good."""
    return 1 / (1 + np.exp(-4 * np.clip(margin, -50, 50)))


def score_quality(documents: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """The documents with the model's score, 0 (bad) to 1 (good), in ``column``."""
    position = documents.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [probability(np.einsum("ij,j->i", text_features(data, offsets, model.letters), model.weights))
                      for _, data, offsets in text_blocks(batch.column(position))]
            if blocks:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(blocks))],
                                                 names=[*batch.schema.names, column])

    return documents.mapInArrow(score, T.StructType([*documents.schema.fields,
                                                     T.StructField(column, T.DoubleType())]))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; labels of one fifth of them are held out of the fit."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    good = spark.read.parquet(f"{folder}/labels.parquet").where((F.col("quality") == 1) & ~held_out)
    scored = score_quality(documents, fit_quality_model(documents, good))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= DECISION).cast("int").alias("predicted"))
