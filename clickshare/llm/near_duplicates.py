"""Near-duplicate documents by an LSH forest of MinHash signatures.

A document is its set of distinct word shingles.  Documents with equal sets
are one node.  Every node enters ``TREES`` sorted orders, each by its own run of
MinHash values.  In such an order a node's neighbours are those it shares its
longest prefix with: a long one where the region is dense, a short one where it
is sparse.  Neighbours whose sketches agree well enough are candidates.
Candidates that hang together are compared on their full sets, all with all in
groups of bounded size; candidates across groups are compared one by one until
none is left between different components.  Links that the orders miss, as they
can where many texts are almost similar enough, come from groups of shingles: two
similar sets differ in so few shingles that some groups are the same in both.  So
all sets of different components that share one are compared as well, and no link
is lost.  Before that, parity bits rule out pairs that differ in too many shingles.

Odd input: documents without words link with nothing and are their own
component.  Repeated rows and repeated ids share a node if their sets are equal.
A NULL id counts only where a component has no other; such documents are kept.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickshare.llm.columns import keeps_columns
from clickshare.llm.components import connected_components
from clickshare.llm.fingerprints import mix, prefix_hash, span_hash, text_blocks, window_starts, word_spans
from clickshare.session import work_root

SIMILARITY_PERCENT = 80
TREES, DEPTH = 16, 6
SKETCH_VALUES = 64
NEIGHBOURS = 4
MIN_AGREEMENT = 38
GROUP_NODES = 1024
PAIRS_AT_ONCE = 1 << 17
KEYS_KEPT = 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row of a block, sorted, and where each row's begin.

    A row with fewer words than a shingle has its whole sequence as its only one.
    """
    data = _LOWER[data]
    starts, ends, rows = word_spans(data, offsets)
    sums = prefix_hash(span_hash(prefix_hash(data), starts, ends))
    begin, owner = window_starts(rows, words)
    count = np.diff(rows)
    short = np.flatnonzero((count > 0) & (count < words))
    hashes = np.concatenate([span_hash(sums, begin, begin + words), span_hash(sums, rows[short], rows[short + 1])])
    owner = np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[first], np.searchsorted(owner[first], np.arange(len(count) + 1))


def _row_reduce(ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Reduce each row's values; rows must not be empty."""
    return ufunc.reduceat(values, bounds[:-1]) if len(bounds) > 1 else values[:0]


def _binary(rows: np.ndarray) -> pa.Array:
    """Each line of a byte matrix as a binary value."""
    rows = np.ascontiguousarray(rows)
    return pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows)]).cast(pa.binary())


def _nodes(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 16-byte name for each set, a line of bytes each."""
    sums = [_row_reduce(np.add, mix(sets + np.uint64(i)), bounds) for i in (1, 2)]
    return np.stack(sums, axis=1).view(np.uint8).reshape(-1, 16)


def parity_bits(sets: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A bit string for each set, whose bits tell if an even or odd number of its shingles fall on them.

    Two sets differ in at least as many shingles as their strings differ in bits.  A string has more bits than its
    set has shingles, a power of two; the exclusive or of its halves is the string of half the length.
    """
    sizes = np.diff(bounds)
    width = np.maximum(np.int64(1) << np.frexp(sizes)[1].astype(np.int64), 64)
    ends = np.cumsum(width)
    places = (sets & np.repeat(width - 1, sizes).astype(np.uint64)).astype(np.int64) + np.repeat(ends - width, sizes)
    bits = np.packbits(np.bincount(places, minlength=width.sum()).astype(np.uint8) & 1)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(np.append(0, ends // 8).astype(np.int32)), pa.py_buffer(bits)])


def sketch_documents(documents: DataFrame, words: int) -> DataFrame:
    """Per document: ``n_shingles`` and, if it has words, its ``node``, MinHash ``signature`` and ``parity`` bits.

    ``row`` is a hash of id and text, by which a document can be found again.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                sets, bounds = shingle_sets(data, offsets, words)
                sizes = np.diff(bounds)
                filled = np.flatnonzero(sizes)
                packed = np.append(bounds[:-1][filled], bounds[-1])
                signature = np.empty((len(filled), len(_FACTORS)), dtype=np.uint8)
                for i, factor in enumerate(_FACTORS):
                    least = _row_reduce(np.minimum, sets * factor, packed)
                    signature[:, i] = mix(least) & np.uint64(255)
                slot = pa.array(np.where(sizes > 0, np.cumsum(sizes > 0) - 1, 0), mask=sizes == 0)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, len(sizes)) for c in ("doc_id", "row")), pa.array(sizes, pa.int64()),
                     *[x.take(slot) for x in (_binary(_nodes(sets, packed)), _binary(signature), parity_bits(sets, packed))]],
                    names=["doc_id", "row", "n_shingles", "node", "signature", "parity"])

    return documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row")).mapInArrow(sketch, T.StructType([
        documents.schema["doc_id"], T.StructField("row", T.LongType()), T.StructField("n_shingles", T.LongType()), T.StructField("node", T.BinaryType()),
        T.StructField("signature", T.BinaryType()), T.StructField("parity", T.BinaryType())]))


def forest_neighbours(nodes: DataFrame) -> DataFrame:
    """Candidate links ``a``, ``b``, ``agreement`` between neighbours in the sorted orders of all trees.

    In each order a node is linked with the nearest one on either side that agrees well enough, so a node in a large
    family has no more links than one in a small family.
    """

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8)
            values = values.reshape(batch.num_rows, TREES * DEPTH)
            halves = values[:, :SKETCH_VALUES:1] & 15
            sketch = _binary(halves[:, ::2] << 4 | halves[:, 1::2])
            for tree in range(TREES):
                key = np.full(batch.num_rows, tree, dtype=np.int64)
                for value in values[:, tree * DEPTH: (tree + 1) * DEPTH].T:
                    key = key << 8 | value
                yield pa.RecordBatch.from_arrays([pa.array(key), batch.column("node"), sketch],
                                                 names=["place", "node", "sketch"])

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            seen = len(last) if last is not None else 0
            table = pa.concat_tables([last, table]) if seen else table
            tree = table["place"].to_numpy() >> (8 * DEPTH)
            sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(table), -1)
            before, after = np.zeros((2, len(table)), dtype=bool)  # who has a link with one before or after it
            for step in range(1, NEIGHBOURS + 1):
                here = np.arange(max(seen - step, 0), len(table) - step)
                differ = sketch[here] ^ sketch[here + step]
                agree = ((differ & 15) == 0).sum(axis=1) + ((differ >> 4) == 0).sum(axis=1)
                good = (agree >= MIN_AGREEMENT) & (tree[here] == tree[here + step]) & ~(after[here] & before[here + step])
                after[here[good]] = before[here[good] + step] = True
                yield pa.RecordBatch.from_arrays(
                    [table["node"].take(here[good]).combine_chunks(), table["node"].take(here[good] + step).combine_chunks(),
                     pa.array(agree[good], pa.int32())], names=["a", "b", "agreement"])
            last = table.slice(max(len(table) - NEIGHBOURS, 0))

    orders = nodes.select("node", "signature").mapInArrow(plant, "place long, node binary, sketch binary")
    partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (orders.repartitionByRange(partitions, "place", "node").sortWithinPartitions("place", "node")
             .mapInArrow(pair, "a binary, b binary, agreement int"))
    return (pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .agg(F.max("agreement").alias("agreement")))


def _pack(text: bytes) -> bytes:
    """A compressed text, about a quarter of the size of its shingle set."""
    return len(text).to_bytes(8, "little") + pa.compress(text, codec="zstd", asbytes=True)


def _unpack(packed: pa.Array) -> pa.Array:
    return pa.array([pa.decompress(t[8:], int.from_bytes(t[:8], "little"), "zstd", asbytes=True) for t in packed.to_pylist()],
                    pa.string())


def _sets_of(packed: pa.Array, words: int) -> list[np.ndarray]:
    """The full shingle set of each packed text; texts that occur several times are read once."""
    different = packed.dictionary_encode()
    sets: list[np.ndarray] = []
    for _, data, offsets in text_blocks(_unpack(different.dictionary)):
        shingles, bounds = shingle_sets(data, offsets, words)
        sets += [shingles[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    return [sets[i] for i in different.indices.to_pylist()]


def _full_texts(documents: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """A text, packed, for each node in ``members`` (``node``, ``first_id``)."""
    wanted = members.select("first_id", F.col("node").alias("wanted"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                raw = [_pack(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(raw)), pa.array(raw, pa.binary())],
                                                 names=["doc_id", "packed"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(_unpack(batch.column("packed"))):
                sets, bounds = shingle_sets(data, offsets, words)
                filled = np.flatnonzero(np.diff(bounds))
                names = _binary(_nodes(sets, np.append(bounds[:-1][filled], bounds[-1])))
                asked, packed = (batch.column(c).take(pa.array(filled + first)) for c in ("wanted", "packed"))
                yield pa.RecordBatch.from_arrays([names, packed], names=["node", "packed"]).filter(pc.equal(names, asked))

    # packed before they are dealt out, since that takes the texts of all documents
    texts = documents.select("doc_id", "text").mapInArrow(pack, T.StructType([
        documents.schema["doc_id"], T.StructField("packed", T.BinaryType())]))
    return (texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("first_id"))).select("packed", "wanted")
            .mapInArrow(collect, "node binary, packed binary").dropDuplicates(["node"]))


def are_linked(common: np.ndarray | int, size_a: np.ndarray | int, size_b: np.ndarray | int) -> np.ndarray | bool:
    """Whether two sets reach the similarity, from the sizes of their intersection and of both."""
    return 100 * common >= SIMILARITY_PERCENT * (size_a + size_b - common)


def link_group(sets: list[np.ndarray]) -> list[int]:
    """Compare all sets of a group; for each the index of the first member of its component."""
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    parent = np.arange(len(sets))
    held = np.zeros(codes.max() + 1, dtype=np.int64)
    for i, (start, size) in enumerate(zip(starts, sizes)):
        held[:] = 0
        held[codes[start: start + size]] = 1
        common = np.add.reduceat(held[codes], starts)
        met = np.unique(parent[are_linked(common, size, sizes)])
        parent[np.isin(parent, met)] = met[0]
    return parent.tolist()


def _group_components(grouped: DataFrame, words: int) -> DataFrame:
    """Components within each group of texts by their full sets: ``node``, ``part`` (one of the nodes) and ``met``.

    ``met`` names the group, in which all sets have been compared.
    """

    def finish(met: int | None, nodes: list[bytes], sets: list[np.ndarray]) -> pa.RecordBatch:
        parts = [nodes[i] for i in link_group(sets)] if nodes else []
        return pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.binary()), pa.array(parts, pa.binary()), pa.array([met] * len(nodes), pa.int64())],
            names=["node", "part", "met"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, nodes, sets = None, [], []
        for batch in batches:
            rows = zip(*[batch.column(c).to_pylist() for c in ("met", "node")], _sets_of(batch.column("packed"), words))
            for met, node, shingles in rows:
                if met != key:
                    yield finish(key, nodes, sets)
                    key, nodes, sets = met, [], []
                nodes.append(node)
                sets.append(shingles)
        yield finish(key, nodes, sets)

    return (grouped.repartition("met").sortWithinPartitions("met", "node")
            .mapInArrow(link, "node binary, part binary, met long"))


def _confirmed(links: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """The candidate links whose full sets are similar enough."""
    left = texts.select(F.col("node").alias("a"), F.col("packed").alias("of_a"))
    right = texts.select(F.col("node").alias("b"), F.col("packed").alias("of_b"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [_sets_of(batch.column(c), words) for c in ("of_a", "of_b")]
            good = [bool(are_linked(len(np.intersect1d(a, b, True)), len(a), len(b))) for a, b in zip(*pairs)]
            yield batch.select(["part_a", "part_b"]).filter(pa.array(good, pa.bool_()))

    return (links.join(left, "a").join(right, "b").select("part_a", "part_b", "of_a", "of_b")
            .mapInArrow(confirm, "part_a binary, part_b binary"))


def _joined_parts(parts: DataFrame, links: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Join the parts (``node``, ``part``, ``met``) of different groups along the candidate links between them."""
    tries = 16
    untried = links
    while True:
        of_a, of_b = (parts.select(F.col("node").alias(c), F.col("part").alias(f"part_{c}"), F.col("met").alias(f"met_{c}")) for c in "ab")
        across = untried.select("a", "b", "agreement").join(of_a, "a").join(of_b, "b").where(
            "part_a <> part_b AND met_a <> met_b")
        best = W.partitionBy(F.least("part_a", "part_b"), F.greatest("part_a", "part_b")).orderBy(
            F.desc("agreement"), "a", "b")
        ranked = across.withColumn("place", F.row_number().over(best)).checkpoint()
        if ranked.isEmpty():
            return parts
        confirmed = _confirmed(ranked.where(F.col("place") <= tries), texts, words).distinct().checkpoint()
        found = connected_components(confirmed.toDF("a", "b"))
        parts = (parts.join(found.withColumnRenamed("node", "part"), "part", "left")
                 .select("node", F.coalesce("component", "part").alias("part"), "met").checkpoint())
        untried = ranked.where(F.col("place") > tries)
        tries *= 256


def _most_apart(size: np.ndarray, partner: np.ndarray) -> np.ndarray:
    """The most shingles in which two linked sets of these sizes can differ."""
    return (size + partner) * (100 - SIMILARITY_PERCENT) // (100 + SIMILARITY_PERCENT)


def _group_keys(sets: np.ndarray, sizes: np.ndarray, bits: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set the keys of ``apart + 1`` of its ``2 ** bits`` groups of shingles, and the set each belongs to.

    A group holds the shingles whose hashes begin with the same bits.  The largest come first, since they are the
    least likely to be equal by chance; empty ones are taken only where there are too few others.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    group = (sets >> (64 - bits[owner]).astype(np.uint64)).astype(np.int64)
    head = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(group, prepend=-1))
    key, of = mix(_row_reduce(np.add, sets, np.append(head, len(sets)))), owner[head]
    order = np.lexsort((key, -np.diff(head, append=len(sets)), of))
    filled = np.bincount(of, minlength=len(sizes))
    rank = np.arange(len(of)) - np.repeat(np.cumsum(filled) - filled, filled)
    chosen = order[rank <= apart[of]]
    keys, owners = [key[chosen]], [of[chosen]]
    for i in np.flatnonzero(filled <= apart):
        empty = np.setdiff1d(np.arange(1 << bits[i]), group[head[of == i]])[: apart[i] + 1 - filled[i]]
        keys.append(mix(mix(empty.astype(np.uint64) + np.uint64(1 << int(bits[i])))))
        owners.append(np.full(len(empty), i))
    return np.concatenate(keys), np.concatenate(owners)


def group_keys(sets: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of groups of shingles, one of which each two linked but different sets share, and the set of each key.

    If two sets differ in at most d shingles, at most d of their groups differ.  So in an order that is the same for
    all sets, the first group that both have is among the first d + 1 of either.  How many groups there are depends
    on the size of the larger set, up to the next power of two.  Sets that may link with larger ones beyond that
    power are also split as those are.
    """
    level = np.frexp(sizes)[1].astype(np.int64)  # sizes are below 2 ** level
    largest = 100 * sizes // SIMILARITY_PERCENT
    found = []
    for up in (0, 1):
        apart = _most_apart(sizes, largest if up else np.minimum(largest, (1 << level) - 1))
        # sets that differ in nothing are one node; these also are all sets with few shingles
        here = np.flatnonzero((_most_apart(sizes, largest) > 0) & (largest >> level * up > 0))
        # about four shingles a group; fewer in small sets, which would often have too few groups
        bits = (level + up - np.searchsorted([5, 8], level + up, side="right"))[here]
        keys, of = _group_keys(sets[np.repeat(np.isin(np.arange(len(sizes)), here), sizes)], sizes[here], bits, apart[here])
        found.append((keys, here[of]))
    return tuple(np.concatenate(x) for x in zip(*found))


def shingle_groups(documents: DataFrame, words: int) -> DataFrame:
    """The :func:`group_keys` of all documents: ``key`` and ``set_key``, a hash of the set's node."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column("text")):
                sets, bounds = shingle_sets(data, offsets, words)
                sizes = np.diff(bounds)
                sizes = sizes[sizes > 0]
                keys, owner = group_keys(sets, sizes)
                ends = np.append(0, np.cumsum(np.bincount(owner, minlength=len(sizes))))
                keys = keys[np.argsort(owner, kind="stable")].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [_binary(_nodes(sets, np.append(0, np.cumsum(sizes)))),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys))], names=["node", "keys"])

    return (documents.select("text").mapInArrow(pick, "node binary, keys array<long>")
            .select(F.xxhash64("node").alias("set_key"), F.explode("keys").alias("key")))


def _may_link(bits: np.ndarray, width: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the pairs of lines ``a``, ``b`` may be linked by their sizes and parity bits.

    ``bits`` has the parity bits of all lines end to end, and ``width`` how many 64-bit values each line has there.
    """
    start = np.cumsum(width) - width

    def lines(rows: np.ndarray, words: int) -> np.ndarray:
        places = start[rows][:, None] + np.arange(words)
        found, wide = bits[places], width[rows] > words
        found[wide] ^= bits[places[wide] + words]
        return found

    good = are_linked(np.minimum(size[a], size[b]), size[a], size[b])
    narrow = np.minimum(width[a], width[b])
    for words in np.unique(narrow[good]).tolist():
        same = np.flatnonzero(good & (narrow == words))
        step = max(PAIRS_AT_ONCE // words, 1)
        for some in (same[i: i + step] for i in range(0, len(same), step)):
            differ = np.bitwise_count(lines(a[some], words) ^ lines(b[some], words)).sum(axis=1, dtype=np.int64)
            good[some] = are_linked((size[a[some]] + size[b[some]] - differ) // 2, size[a[some]], size[b[some]])
    return good


def _first_meetings(kept: np.ndarray, key: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the pairs of lines ``a``, ``b`` share no key less than theirs among the first ones ``kept`` of each."""
    first = np.ones(len(a), dtype=bool)
    left = np.arange(len(a))
    for column in kept.T:
        left = left[column[a[left]] < key[a[left]]]  # keys are sorted, so the others have no lesser one left
        again = (kept[b[left]] == column[a[left]][:, None]).any(axis=1)
        first[left[again]] = False
        left = left[~again]
    return first


def _pairs_of_lists(table: pa.Table, every: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of sets of different parts that may be linked, in rows sorted by key and part.

    Sets of one group ``met`` have been compared before.  A pair that shares many keys is given out at the least of
    them, if that is among the ``first_keys`` of both.  Unless ``every`` pair is asked for, a set gets one partner
    before it and one after it.
    """
    key, part, met, set_key, size = (table[c].to_numpy() for c in ("key", "part_key", "met", "set_key", "size"))
    bits = np.frombuffer(b"".join(table["parity"].to_pylist()), np.uint64)
    width = pc.binary_length(table["parity"]).to_numpy().astype(np.int64) // 8
    kept = pc.list_flatten(table["first_keys"]).to_numpy().reshape(-1, KEYS_KEPT)
    ends = np.searchsorted(key, key, side="right")
    turns = np.append(np.flatnonzero((key[1:] != key[:-1]) | (part[1:] != part[:-1])) + 1, len(key))
    others = np.repeat(turns, np.diff(turns, prepend=0))  # where the next part begins
    many = ends - others
    total = np.cumsum(many)
    at = 0
    while at < len(many):
        to = max(int(np.searchsorted(total, total[at] - many[at] + PAIRS_AT_ONCE, side="right")), at + 1)
        less = np.repeat(np.arange(at, to), many[at:to])
        more = others[less] + np.arange(len(less)) - np.repeat(total[at:to] - many[at:to] - (total[at] - many[at]), many[at:to])
        new = met[less] != met[more]
        less, more = less[new], more[new]
        new = _first_meetings(kept, key, less, more)
        less, more = less[new], more[new]
        good = _may_link(bits, width, size, less, more)
        pairs = [set_key[x[good]] for x in (less, more)]
        if not every:
            first = np.union1d(*[np.unique(x, return_index=True)[1] for x in pairs])
            pairs = [x[first] for x in pairs]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in pairs], names=["a", "b"])
        at = to


def shared_groups(groups: DataFrame) -> DataFrame:
    """The groups of shingles (``key``, ``set_key``) that different sets have in common."""
    same = W.partitionBy("key")
    return (groups.withColumn("least", F.min("set_key").over(same)).withColumn("greatest", F.max("set_key").over(same))
            .where("least <> greatest").select("key", "set_key").distinct())


def group_links(shared: DataFrame, nodes: DataFrame, parts: DataFrame, every: bool) -> DataFrame:
    """Pairs of nodes in different ``parts`` that may be linked by their groups of shingles, sizes and parity bits.

    These are all such pairs or, unless ``every`` one is asked for, a few for each node, which suffice to join most
    parts.  ``agreement`` is the number of groups that gave out the pair, mostly one.  If ``parts`` tells in which group a node has
    ``met`` others, those are not paired again.
    """

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # rows whose key may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            key = batch.column("key").to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            if held and (cut or held[-1].column("key")[0].as_py() != key[0]):
                yield from _pairs_of_lists(pa.Table.from_batches([*held, batch.slice(0, cut)]), every)
                held = []
            elif cut:
                yield from _pairs_of_lists(pa.Table.from_batches([batch.slice(0, cut)]), every)
            held.append(batch.slice(cut))
        if held:
            yield from _pairs_of_lists(pa.Table.from_batches(held), every)

    same = W.partitionBy("key")
    met = F.col("met") if "met" in parts.columns else F.xxhash64("node")
    lists = shared.join(parts.select(
        F.xxhash64("node").alias("set_key"), F.xxhash64("part").alias("part_key"), met.alias("met")), "set_key")
    mixed = (lists.select("*", *[f(c).over(same).alias(f"{name}_{c}") for c in ("part_key", "met")
                                 for name, f in (("least", F.min), ("greatest", F.max))])
             .where("least_part_key <> greatest_part_key AND least_met <> greatest_met")
             .select("key", "set_key", "part_key", "met").checkpoint())
    first_keys = F.slice(F.concat(F.sort_array(F.collect_list("key")), F.array_repeat(F.lit((1 << 63) - 1), KEYS_KEPT)), 1, KEYS_KEPT)
    sized = (mixed.join(nodes.select(F.xxhash64("node").alias("set_key"), F.col("n_shingles").alias("size"), "parity"), "set_key")
             .join(mixed.groupBy("set_key").agg(first_keys.alias("first_keys")), "set_key"))
    pairs = (sized.repartition("key").sortWithinPartitions("key", "part_key").mapInArrow(pair, "a long, b long")
             .groupBy(F.least("a", "b").alias("key_a"), F.greatest("a", "b").alias("key_b"))
             .agg(F.count(F.lit(1)).alias("agreement")))
    for c in "ab":
        pairs = pairs.join(nodes.select(F.xxhash64("node").alias(f"key_{c}"), F.col("node").alias(c)), f"key_{c}")
    return pairs.select("a", "b", "agreement")


def _release(spark: SparkSession) -> None:
    """Have Spark drop the shuffles and checkpoints of tables that nothing refers to any more.

    It does so only after a garbage collection, which a driver with free memory may put off until disks are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def near_duplicate_components(documents: DataFrame, words: int) -> DataFrame:
    """Per document: ``doc_id``, ``row``, ``n_shingles`` and ``component_id``, the least id of its component.

    Shingles have ``words`` words.  Documents without any have a component of their own.
    """
    work_root(documents.sparkSession)
    sketches = sketch_documents(documents, words).checkpoint()
    nodes = sketches.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"),
        F.first("n_shingles").alias("n_shingles"), F.first("parity").alias("parity"))
    links = forest_neighbours(nodes.select("node", "signature").checkpoint()).checkpoint()
    clusters = connected_components(links)
    sizes = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / GROUP_NODES).alias("splits"))
    members = clusters.join(sizes, "component").select(
        "node", F.xxhash64("component", F.pmod(F.xxhash64("node"), "splits")).alias("met"))
    members = members.join(nodes.select("node", "first_id"), "node").checkpoint()
    texts = _full_texts(documents, members, words).checkpoint()
    _release(documents.sparkSession)
    parts = _group_components(members.select("node", "met").join(texts, "node"), words).checkpoint()
    parts = _joined_parts(parts, links, texts, words)
    parts = nodes.select("node").join(parts, "node", "left").select(
        "node", F.coalesce("part", "node").alias("part"), F.coalesce("met", F.xxhash64("node")).alias("met")).checkpoint()
    del links, clusters, sizes, members, texts
    _release(documents.sparkSession)
    shared = shared_groups(shingle_groups(documents, words)).checkpoint()
    _release(documents.sparkSession)
    for every in (False, True):  # parts that the first pass joins need no more pairs
        links = group_links(shared, nodes, parts, every).checkpoint()
        if links.isEmpty():
            break
        _release(documents.sparkSession)
        ends = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        texts = _full_texts(documents, nodes.select("node", "first_id").join(ends, "node"), words).checkpoint()
        _release(documents.sparkSession)
        parts = _joined_parts(parts, links, texts, words)
    least = (parts.join(nodes.select("node", "first_id"), "node")
             .withColumn("component_id", F.min("first_id").over(W.partitionBy("part"))).select("node", "component_id"))
    own = nodes.select("node", "first_id").join(least, "node", "left").select(
        "node", F.coalesce("component_id", "first_id").alias("component_id"))
    found = sketches.drop("signature", "parity").join(own, "node", "left")
    return found.select("doc_id", "row", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


@keeps_columns
def drop_near_duplicates(documents: DataFrame, words: int = 5) -> DataFrame:
    """One document of each near-duplicate component, the one with the least id; columns stay."""
    found = near_duplicate_components(documents, words)
    stays = found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    # rows of one component with the same id: the one with the least hash stays, once
    first = stays.groupBy("component_id", F.when(F.col("n_shingles") == 0, F.col("row"))).agg(F.min("row").alias("row"))
    rows = documents.withColumn("row", F.xxhash64("doc_id", "text"))
    return rows.join(first.select("row"), "row", "left_semi").dropDuplicates(["row"]).select(
        *[F.col(f"`{c}`") for c in documents.columns])


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document by two-word shingles, and whether the document stays."""
    found = near_duplicate_components(spark.read.parquet(f"{folder}/documents.parquet"), words=2)
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
