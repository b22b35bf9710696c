"""Clusters, whitening and the language model against brute force, with small made-up rows."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickshare.llm import centroid_clusters, language_model
from clickshare.llm.array_sums import array_sum
from clickshare.llm.centroid_clusters import Centroids, cluster_vectors, reassign, squared_distance, vector_cluster_report
from clickshare.llm.language_model import HiddenMarkovModel, expected_uses, log_likelihood, score_texts
from clickshare.llm.whitening import identity_error, leading_components, whiten_vectors

VECTORS = "vec_id long, embedding array<double>, row int"


def brute_force_clusters(x, points, rounds):
    def nearest():
        return ((x[:, None] - points[None]) ** 2).sum(axis=2).argmin(axis=1)

    for _ in range(rounds):
        labels = nearest()
        points = np.array([x[labels == c].sum(axis=0) // (labels == c).sum() if (labels == c).any() else p
                           for c, p in enumerate(points)])
    labels = nearest()
    return labels, squared_distance(x, points[labels]), points


def test_bounds_never_change_an_assignment():
    random = np.random.default_rng(1)
    for k in (1, 2, 3, 9):
        x = random.integers(-6, 7, (400, 3)).astype(np.int32)  # few values, so many ties
        points, before, state = x[:k].astype(np.int64), None, None
        for _ in range(12):
            centroids = Centroids(points, before)
            state = reassign(x, state, centroids)
            distances = ((x[:, None] - points[None]) ** 2).sum(axis=2)
            assert (state[0] == distances.argmin(axis=1)).all()
            before = points
            points = np.array([x[state[0] == c].sum(axis=0) // (state[0] == c).sum() if (state[0] == c).any() else p
                               for c, p in enumerate(points)])


def test_clusters_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(centroid_clusters, "BLOCK_VECTORS", 50)
    random = np.random.default_rng(2)
    rows = [(i, (random.standard_normal(4) + i % 5).tolist(), i) for i in range(500)]
    odd = [(900, None, 0), (901, [1.0], 0), (902, [1.0, None, 1.0, 1.0], 0), (903, [1.0, math.nan, 1.0, 1.0], 0),
           (904, [1.0, math.inf, 1.0, 1.0], 0), (905, [], 0), (7, rows[7][1], 1)]
    vectors = spark.createDataFrame([*rows, *odd], VECTORS).repartition(3)
    labels, points = cluster_vectors(vectors, "vec_id", "embedding", 4, k=5, rounds=4)
    start = [r.vec_id for r in vectors.where("vec_id < 900").dropDuplicates(["vec_id"]).orderBy(
        F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)).limit(5).collect()]
    kept = [*rows, odd[-1]]
    x = np.floor(1024 * np.array([r[1] for r in kept])).astype(np.int64)
    want, distances, centres = brute_force_clusters(x, x[start], 4)
    assert (points == centres).all()
    assert Counter((r.id, r.cluster, r.distance) for r in labels.collect()) == Counter(
        zip([r[0] for r in kept], want.tolist(), distances.tolist()))


def test_clusters_of_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5, 0.5], 0), (None, [2.0, 2.0], 0)], VECTORS)
    labels, points = cluster_vectors(few, "vec_id", "embedding", 2)
    assert len(points) == 2 and {r.distance for r in labels.collect()} == {0}
    assert cluster_vectors(few.where("false"), "vec_id", "embedding", 2)[0].count() == 0


def test_cluster_report_adds_up(spark, small_tables):
    rows = vector_cluster_report(spark, small_tables).collect()
    total, by_cluster = sum(r.distance for r in rows), Counter()
    for r in rows:
        by_cluster[r.cluster] += r.distance
    assert all(r.inertia == total and r.cluster_inertia == by_cluster[r.cluster] for r in rows)
    assert len({(r.cluster, r.centroid_sha256) for r in rows}) == len(by_cluster)


@pytest.mark.parametrize("spectrum", [[9, 5, 2, 1, 0.5], [4, 4, 4, 1, 1], [3, 3, 3, 3, 3], [7, 1, 0, 0, 0]])
def test_components_are_eigenvectors(spectrum):
    random = np.random.default_rng(3)
    turn = np.linalg.qr(random.standard_normal((5, 5)))[0]
    for matrix in (turn @ np.diag(spectrum) @ turn.T, np.diag(np.array(spectrum, dtype=float))):
        values, vectors = leading_components(matrix, 4)
        assert np.allclose(values, [v for v in sorted(spectrum, reverse=True)[:4] if v], atol=1e-12)
        assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
        assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12)


def test_whitened_vectors_are_uncorrelated(spark):
    random = np.random.default_rng(4)
    plain = random.standard_normal((300, 6)) @ random.standard_normal((6, 6)) + 3
    rows = [(i, v.tolist(), 0) for i, v in enumerate(plain)]
    odd = [(400, None, 0), (401, [math.nan] * 6, 0), (402, [1.0, None, 1.0, 1.0, 1.0, 1.0], 0), (403, [1.0], 0), (5, rows[5][1], 1)]
    vectors = spark.createDataFrame([*rows, *odd], VECTORS).repartition(3)
    whitened, distinct, model = whiten_vectors(vectors, "vec_id", "embedding")
    assert identity_error(distinct, model) < 1e-9 and model.n == 300
    found = {(r.id, r.component): (r.whitened, r.deviation) for r in whitened.collect()}
    x = np.floor(256 * plain).astype(np.int64)
    z = np.array([[found[i, c][0] for c in range(1, 5)] for i in range(300)])
    assert np.allclose(np.cov(z.T, bias=True), np.eye(4), atol=1e-9)
    assert all(found[i, 1][1] == int(((300 * x[i] - x.sum(axis=0)) ** 2).sum()) for i in range(300))
    assert whitened.count() == 301 * 4


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [0.5, 0.5], 0), (2, [0.5, 0.5], 0)], VECTORS)
    assert whiten_vectors(same, "vec_id", "embedding")[0].count() == 0
    assert whiten_vectors(same.where("false"), "vec_id", "embedding")[0].count() == 0


def made_up_model(k, m):
    random = np.random.default_rng(5)
    step, emit = random.uniform(0.1, 1, (k, k)), random.uniform(0.1, 1, (m, k))
    return HiddenMarkovModel(np.array([0.7, 0.3]), step / step.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def paths(classes, model):
    """The chance of every path of states through a text, with the path."""
    for path in product(range(len(model.start)), repeat=len(classes)):
        chance = model.start[path[0]] * model.emit[classes[0], path[0]]
        for a, b, word in zip(path, path[1:], classes[1:]):
            chance *= model.step[a, b] * model.emit[word, b]
        yield chance, path


def test_likelihood_equals_the_sum_over_all_paths(monkeypatch):
    monkeypatch.setattr(language_model, "SEGMENT", 3)
    model, random = made_up_model(2, 4), np.random.default_rng(6)
    texts = [random.integers(0, 4, n) for n in (1, 8, 3, 4, 9, 2)]
    got = log_likelihood(np.concatenate(texts), np.cumsum([len(t) for t in texts]), model)
    assert np.allclose(got, [math.log(sum(c for c, _ in paths(t, model))) for t in texts], atol=1e-12)


def test_expected_uses_equal_the_mean_over_all_paths(monkeypatch):
    model, random = made_up_model(2, 4), np.random.default_rng(7)
    texts = [random.integers(0, 4, n) for n in (1, 6, 3, 6, 2)]
    first, step, emit = np.zeros(2), np.zeros((2, 2)), np.zeros((2, 4))
    for text in texts:
        total = sum(c for c, _ in paths(text, model))
        for chance, path in paths(text, model):
            first[path[0]] += chance / total
            for a, b in zip(path, path[1:]):
                step[a, b] += chance / total
            for word, state in zip(text, path):
                emit[state, word] += chance / total
    want = np.concatenate([first, step.ravel(), emit.ravel()])
    for group in (1, 7, 100):
        monkeypatch.setattr(language_model, "GROUP_WORDS", group)
        got = expected_uses(np.concatenate(texts), np.cumsum([len(t) for t in texts]), model)
        assert np.allclose(got, want, atol=1e-12)


def made_up_languages(n):
    """Invented texts of two invented languages which share some words."""
    random = np.random.default_rng(8)
    for i in range(n):
        own = [f"{'xy'[i % 2]}{w}" for w in random.integers(0, 60, 40)]
        yield i, " ".join(w if random.random() < 0.7 else f"both{i % 9}" for w in own)


@pytest.mark.parametrize("looked_up", [1 << 20, 30, 0])
def test_scores_of_texts(spark, monkeypatch, looked_up):
    monkeypatch.setattr(language_model, "LOOKED_UP", looked_up)
    texts = [*made_up_languages(120), (500, None), (501, ""), (502, "Never seen before"), (None, "X1 x1"), (3, "x1")]
    documents = spark.createDataFrame([(i, t, "tag") for i, t in texts], "doc_id long, text string, row string")
    rows = score_texts(documents, (F.col("doc_id") % 5 == 1) | (F.col("doc_id") >= 500)).collect()
    assert len(rows) == len(texts)

    words = {(i, t): [*(t or "").lower().split(), None] for i, t in texts}
    counts = Counter(w for (i, _), ws in words.items() if i is None or i % 5 != 1 and i < 500 for w in ws)
    total = math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    want = Counter((i, len(ws), sum(counts[w] > 0 for w in ws), round(sum(math.log10(counts[w] + 0.5) - total for w in ws), 6))
                   for (i, _), ws in words.items())
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows) == want
    unseen = [r for r in rows if r.held_out and r.doc_id < 500]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_scores_without_training_texts(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = score_texts(documents, F.lit(True)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows} == {(1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0)}
    assert all(math.isfinite(r.score) for r in rows)
    assert score_texts(documents.where("false"), F.lit(True)).count() == 0


def test_array_sum_is_whole(spark, monkeypatch):
    monkeypatch.setattr("clickshare.llm.array_sums.SLICE_VALUES", 7)
    rows = spark.range(1000).repartition(5)
    total = array_sum(rows, lambda batch: np.bincount(batch.column(0).to_numpy() % 30, minlength=30), np.int64)
    assert total.tolist() == [34] * 10 + [33] * 20
