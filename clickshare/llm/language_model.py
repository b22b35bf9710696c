"""Hidden Markov language model: how likely is a text, given the rest of the corpus?

A text runs through hidden states, each with its own habits: a language, a topic,
a kind of junk.  Every state emits word classes.  The ``OWN`` most frequent words are
a class each; all other words share one with those of the same ending, inside
which a word has its share of the corpus counts.  So the model's table stays the
same size however many words a corpus has, while the counts cover every word.

1. Count all words of the training texts.
2. Write every text as class numbers.  Frequent words are looked up in a bounded
   table; the others find their counts by a join.
3. Baum-Welch: each round adds up the expected uses of states, steps and classes over
   all partitions.  The first rounds read a quarter of the training texts each,
   enough to tell the states apart; the last ones read all of them.
4. The forward recursion, scaled at every word, gives the exact likelihood.  Texts
   longer than ``SEGMENT`` words are cut; each later segment is read from every state
   it may begin in, and the segments are joined without loss.

Words are known by 64-bit keys that hold the ending's class.  Two different words could
share a key and then their counts, about once in a billion different words.

Odd input: NULL and empty texts consist of their end only.  Repeated rows get equal
scores up to rounding.  Rows without an id are used for training.  Without training texts
every word is unknown.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickshare.llm.array_sums import array_sum
from clickshare.llm.fingerprints import prefix_hash, span_hash, text_blocks, word_spans
from clickshare.session import new_work_dir

STATES = 12
OWN, ENDINGS = 1 << 14, 1 << 14  # class 0 is the end of a text, classes from OWN on are endings
CLASSES = OWN + ENDINGS
LOOKED_UP = 1 << 20              # words in the table that every task holds
SEGMENT, PIECE, GROUP_WORDS = 2048, 512, 1 << 18
FIRST_ROUNDS, PARTS, LAST_ROUNDS = 8, 4, 2
SMOOTHING = 50.0                 # uses of a state that follow the corpus instead of the state's own
UNSEEN = 0.001                   # least uses granted to an ending
STAY = 0.95                      # chance of staying in a state before anything is learnt
END_KEY = 0

ENCODED = ("doc_id long, held_out boolean, classes binary, n_tokens long, n_known long, "
           "count_logs double, class_logs double, rare array<long>")


def word_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Key of each word of a block, letters A-Z as small ones, and the first word of each row."""
    low = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    starts, ends, rows = word_spans(low, offsets)
    keys = span_hash(prefix_hash(low), starts, ends)
    tail = np.zeros(len(starts), dtype=np.uint32)
    for back in (1, 2, 3):
        tail = tail << np.uint32(8) | np.where(ends - back >= starts, low[ends - back], 0)
    ending = (tail * np.uint32(2654435761)) >> np.uint32(18)
    return (keys & ~np.uint64(ENDINGS - 1) | ending).view(np.int64), rows


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (its key) and ``n``, how often it occurs in ``text``; the end of each text counts too."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = [word_keys(data, offsets)[0] for _, data, offsets in text_blocks(batch.column("text"))]
                found = pa.array(np.concatenate(keys)).value_counts()
                ends = pa.RecordBatch.from_arrays([pa.array([END_KEY]), pa.array([batch.num_rows])], names=["word", "n"])
                yield from (pa.RecordBatch.from_arrays(found.flatten(), names=["word", "n"]), ends)

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """What every task needs to know about the words: the frequent ones by key, and the corpus totals."""

    tokens: int
    words: int
    least: int                # words used less often are not in the table
    keys: np.ndarray          # ascending
    logs: np.ndarray          # log10(n + 0.5) of each
    classes: np.ndarray       # own class, or 0
    class_share: np.ndarray   # of all training words
    ending_logs: np.ndarray   # log10 of what an ending's words share

    @property
    def log_total(self) -> float:
        return float(np.log10(self.tokens + 0.5 * (self.words + 1)))


def summarise_counts(counts: DataFrame) -> Vocabulary:
    """Totals, the table of frequent words and the size of each ending; all bounded whatever the corpus."""
    size_class = F.floor(16 * F.log2("n")).cast("int")
    sizes = counts.groupBy(size_class.alias("size")).agg(F.count(F.lit(1)), F.sum("n"), F.min("n")).collect()
    tokens, words, taken, least = sum(s[2] for s in sizes), sum(s[1] for s in sizes), 0, 1 << 62
    for _, different, _, smallest in sorted(sizes, reverse=True):
        taken += different
        if taken > LOOKED_UP:
            break
        least = smallest
    frequent = counts.where((F.col("n") >= least) & (F.col("word") != END_KEY)).toArrow()
    keys, n = (frequent.column(c).to_numpy() for c in ("word", "n"))
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    own = np.lexsort((keys, -n))[: OWN - 1]
    classes = np.zeros(len(keys), dtype=np.uint16)
    classes[own] = np.arange(1, len(own) + 1)

    used, different = np.zeros(ENDINGS), np.zeros(ENDINGS)
    by_ending = counts.where(F.col("word") != END_KEY).groupBy(F.col("word").bitwiseAND(F.lit(ENDINGS - 1)).alias("ending"))
    for ending, uses, kinds in by_ending.agg(F.sum("n"), F.count(F.lit(1))).collect():
        used[ending], different[ending] = uses, kinds
    np.subtract.at(used, keys[own] & (ENDINGS - 1), n[own])
    np.subtract.at(different, keys[own] & (ENDINGS - 1), 1)

    ends = tokens - int(used.sum()) - int(n[own].sum())
    shared = used + 0.5 * (different + 1)
    once = next((s[1] for s in sizes if s[0] == 0), 0)  # as many uses as new texts will have of unseen words
    unseen = UNSEEN + once * (different + 1) / (different.sum() + ENDINGS)
    weight = np.concatenate([[ends + 0.5], n[own], np.zeros(OWN - 1 - len(own)), used + unseen])
    return Vocabulary(tokens, words, least, keys, np.log10(n + 0.5), classes, weight / weight.sum(), np.log10(shared))


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each text as class numbers, with the count logarithms of its frequent words and the keys of the others.

    ``count_logs`` adds up log10(n + 0.5) over all words found, ``class_logs`` the log10 share
    of each word in its class, still without the count of words in ``rare``.
    """
    v = vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                keys, rows = word_keys(data, offsets)
                place = np.minimum(np.searchsorted(v.keys, keys), max(len(v.keys) - 1, 0))
                hit = v.keys[place] == keys if len(v.keys) else np.zeros(len(keys), dtype=bool)
                own = np.where(hit, v.classes[place] if len(v.keys) else 0, 0)
                logs = np.where(hit, v.logs[place] if len(v.keys) else 0.0, 0.0)
                ending = keys & (ENDINGS - 1)
                within = np.where(own > 0, 0.0, logs - v.ending_logs[ending])
                size = len(rows) - 1
                words = np.diff(rows)
                owner = np.repeat(np.arange(size), words)
                classes = np.zeros(len(keys) + size, dtype="<u2")  # zeros: the ends
                classes[np.arange(len(keys)) + owner] = np.where(own > 0, own, OWN + ending)
                rare = np.concatenate([[0], np.cumsum(np.bincount(owner[~hit], minlength=size))]).astype(np.int32)
                ends = np.arange(size + 1, dtype=np.int32) + rows.astype(np.int32)
                packed = pa.BinaryArray.from_buffers(pa.binary(), size, [None, pa.py_buffer(2 * ends), pa.py_buffer(classes)])
                part = batch.slice(first, size)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), packed, pa.array(words + 1),
                     pa.array(np.bincount(owner[hit], minlength=size)), pa.array(np.bincount(owner, logs, size), pa.float64()),
                     pa.array(np.bincount(owner, within, size), pa.float64()),
                     pa.ListArray.from_arrays(pa.array(rare), pa.array(keys[~hit]))],
                    names=["doc_id", "held_out", "classes", "n_tokens", "n_known", "count_logs", "class_logs", "rare"])

    return documents.select("doc_id", "held_out", "text").mapInArrow(run, ENCODED)


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Chances of the first state, of each next state and, by class and state, of each word class."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray


def untrained(class_share: np.ndarray, states: int = STATES, seed: int = 11) -> HiddenMarkovModel:
    """States that differ a little at random and are seldom left."""
    emit = class_share[:, None] * np.random.default_rng(seed).uniform(0.5, 1.5, (len(class_share), states))
    step = np.full((states, states), (1 - STAY) / max(states - 1, 1))
    np.fill_diagonal(step, STAY if states > 1 else 1)
    return HiddenMarkovModel(np.full(states, 1 / states), step, emit / emit.sum(axis=0))


def expected_uses(classes: np.ndarray, ends: np.ndarray, model: HiddenMarkovModel) -> np.ndarray:
    """Expected first states, steps and emissions of texts that end at ``ends``, in one array.

    Texts are read in pieces of ``PIECE`` words, all pieces of a group side by side.
    """
    k = len(model.start)
    lengths = np.diff(ends, prepend=0)
    pieces = -(-lengths // PIECE)
    begin = np.repeat(ends - lengths, pieces) + PIECE * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    size = np.minimum(np.repeat(ends, pieces) - begin, PIECE)
    first, step, emit = np.zeros(k), np.zeros((k, k)), np.zeros((k, len(model.emit)))
    group = (np.cumsum(size) - 1) // GROUP_WORDS
    for number in range(int(group[-1]) + 1 if len(group) else 0):
        mine = np.flatnonzero(group == number)
        if not len(mine):
            continue
        mine = mine[np.argsort(-size[mine], kind="stable")]
        active = np.searchsorted(-size[mine], -np.arange(size[mine[0]]), side="left")  # pieces longer than each place
        at = np.concatenate([[0], np.cumsum(active)])
        words = np.concatenate([classes[begin[mine[:n]] + place] for place, n in enumerate(active)])
        ahead = model.emit[words]
        forward, scale = np.empty_like(ahead), np.empty(len(words))
        state = np.broadcast_to(model.start, (active[0], k))
        for place, n in enumerate(active):
            here = slice(at[place], at[place + 1])
            state = (state if place == 0 else state[:n] @ model.step) * ahead[here]
            scale[here] = state.sum(axis=1)
            state = state / scale[here, None]
            forward[here] = state
        ahead /= scale[:, None]
        later, weight = np.ones((active[-1], k)), forward  # ``weight`` becomes the chance of each state at each word
        for place in reversed(range(len(active))):
            here = slice(at[place], at[place + 1])
            arriving = later * ahead[here]
            weight[here] *= later
            if place:
                step += forward[at[place - 1]: at[place - 1] + active[place]].T @ arriving
                later = np.ones((active[place - 1], k))
                later[: active[place]] = arriving @ model.step.T
        first += weight[: active[0]].sum(axis=0)
        for s in range(k):
            emit[s] += np.bincount(words, weight[:, s], len(model.emit))
    return np.concatenate([first, (step * model.step).ravel(), emit.ravel()])


def _class_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The class numbers of a batch laid end to end and where each text ends."""
    texts = column.to_pylist()
    return np.frombuffer(b"".join(texts), "<u2"), np.cumsum([len(t) // 2 for t in texts])


def improve(texts: DataFrame, model: HiddenMarkovModel, class_share: np.ndarray) -> HiddenMarkovModel:
    """One round of Baum-Welch over ``classes``."""
    k = len(model.start)
    uses = array_sum(texts.select("classes"), lambda batch: expected_uses(*_class_lists(batch.column(0)), model))
    if not len(uses):
        return model
    first, step, emit = uses[:k] + 1, uses[k: k + k * k].reshape(k, k) + 1, uses[k + k * k:].reshape(k, -1).T
    emit = emit + SMOOTHING * class_share[:, None]
    return HiddenMarkovModel(first / first.sum(), step / step.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def train(encoded: DataFrame, class_share: np.ndarray, states: int = STATES) -> HiddenMarkovModel:
    """Baum-Welch over the texts of ``encoded`` that are not held out."""
    model = untrained(class_share, states)
    texts = encoded.where("NOT held_out")
    part = F.pmod(F.xxhash64("row"), F.lit(PARTS))
    for number in range(FIRST_ROUNDS):
        model = improve(texts.where(part == number % PARTS), model, class_share)
    for _ in range(LAST_ROUNDS):
        model = improve(texts, model, class_share)
    return model


def log_likelihood(classes: np.ndarray, ends: np.ndarray, model: HiddenMarkovModel) -> np.ndarray:
    """Natural logarithm of the chance of each text, by the scaled forward recursion over all of it."""
    k = len(model.start)
    lengths = np.diff(ends, prepend=0)
    segments = -(-lengths // SEGMENT)
    place = np.arange(segments.sum()) - np.repeat(np.cumsum(segments) - segments, segments)
    begin = np.repeat(ends - lengths, segments) + SEGMENT * place
    size = np.minimum(np.repeat(ends, segments) - begin, SEGMENT)
    lanes = np.repeat(np.arange(len(begin)), np.where(place == 0, 1, k))  # a later segment is read once per state before it
    lane_start = np.concatenate([[0], np.cumsum(np.where(place == 0, 1, k))])
    before = np.arange(len(lanes)) - lane_start[lanes]
    order = np.argsort(-size[lanes], kind="stable")
    state = np.where((place[lanes] == 0)[:, None], model.start, model.step[before])[order]
    lane_begin, lane_size = begin[lanes][order], size[lanes][order]
    logs = np.zeros(len(lanes))
    for at, n in enumerate(np.searchsorted(-lane_size, -np.arange(lane_size[0] if len(lanes) else 0), side="left")):
        reached = (state[:n] if at == 0 else state[:n] @ model.step) * model.emit[classes[lane_begin[:n] + at]]
        scale = reached.sum(axis=1)
        state[:n] = reached / scale[:, None]
        logs[:n] += np.log(scale)
    back = np.argsort(order)
    state, logs = state[back], logs[back]
    out = logs[lane_start[:-1][place == 0]]
    text_start = np.cumsum(segments) - segments
    for text in np.flatnonzero(segments > 1):
        now = state[lane_start[text_start[text]]]
        for segment in range(text_start[text] + 1, text_start[text] + segments[text]):
            mine = slice(lane_start[segment], lane_start[segment + 1])
            largest = logs[mine].max()
            now = (now * np.exp(logs[mine] - largest)) @ state[mine]
            out[text] += largest + np.log(now.sum())
            now = now / now.sum()
    return out


def _likelihoods(model: HiddenMarkovModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                logs = log_likelihood(*_class_lists(batch.column("classes")), model) / np.log(10)
                yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(logs)], names=["row", "state_logs"])

    return run


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Train on the documents that are not ``held_out`` and score all of them.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 chance by smoothed word counts alone) and ``score`` (log10 chance by the model).
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "language-model")
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    word_counts(texts.where("NOT held_out")).write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")
    vocabulary = summarise_counts(counts)
    encode(texts, vocabulary).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{work}/encoded")
    encoded = spark.read.parquet(f"{work}/encoded")
    model = train(encoded, vocabulary.class_share)

    rare = (encoded.select("row", F.explode("rare").alias("word"))
            .join(counts.where(F.col("n") < vocabulary.least), "word", "left")
            .groupBy("row").agg(F.count("n").alias("rare_known"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs")))
    ends = counts.where(F.col("word") == END_KEY).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    likelihood = encoded.select("row", "classes").mapInArrow(_likelihoods(model), "row long, state_logs double")
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    return (encoded.drop("classes", "rare").join(likelihood, "row").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("count_logs") + rare_logs + F.lit(float(np.log10(ends + 0.5)))
         - F.col("n_tokens") * F.lit(vocabulary.log_total)).alias("base_score"),
        (F.col("state_logs") + F.col("class_logs") + rare_logs).alias("score")))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model of four fifths of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_texts(documents, F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
