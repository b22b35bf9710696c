"""The corpus pipeline from end to end, with made-up documents."""

import numpy as np
import pytest

from corpus_pipeline import STAGES, run

SCHEMA = "doc_id long, text string, source string, n_chars long, row int, size int, spans string"


def made_up_prose(seed, n):
    """Invented words in random order."""
    return " ".join(f"word{i}" for i in np.random.default_rng(seed).integers(0, 5000, n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    passage = made_up_prose(900, 60)
    texts = {i: made_up_prose(i, 150) for i in range(40)}
    texts[40] = texts[3]  # a copy
    texts[41] = texts[4] + " with a new end"
    texts[42], texts[43] = (made_up_prose(i, 100) + " " + passage for i in (42, 43))
    texts |= {44: "too short", 45: "same words again " * 60, 46: None, 47: ""}
    rows = [(i, t, "web", len(t or ""), 1, 2, "kept") for i, t in texts.items()]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(0, 40, 2)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_acts_on_what_the_one_before_kept(spark, folder):
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in STAGES[:-1]:
        columns = docs.schema.names
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.schema.names == columns
        assert docs.where("row = 1 AND size = 2 AND spans = 'kept'").count() == docs.count()
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(left["quality rules"]) == set(range(44))
    assert set(left["near duplicates"]) == {*range(40), 42, 43}
    cut = left["repeated passages"]
    assert len(cut[42].split()) == 160 and len(cut[43].split()) == 100
    words, mixed = (sum(len(t.split()) for t in part.values()) for part in (cut, left["source mix"]))
    assert set(left["source mix"]) == set(cut) and abs(mixed - words) < 0.01 * words  # whole blocks of words


def test_all_kept_tokens_are_packed(spark, folder):
    pieces = run(spark, folder).toPandas()
    assert set(pieces.doc_id) == {*range(40), 42, 43}


def test_an_empty_corpus_gives_no_sequences(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    assert run(spark, str(tmp_path)).count() == 0
