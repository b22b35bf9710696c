"""Exact nearest neighbours of binary codes by multi-index hashing.

A 64-bit code is cut into segments, and an index lists the codes with each value
of each segment.  If every segment of a code differs from the query's in more
than ``r`` bits, the codes differ in at least ``SEGMENTS * (r + 1)`` bits.  So
the search looks up all segment values within a radius of 0, then 1, and so on,
and measures what it finds.  A query is done once its k-th distance is below that
bound: no code left out can be nearer.

Odd input: vectors that are NULL, empty or have no id are neither found nor
searched for.  Equal codes are indexed once, with their least ids.  Ties go to the
smaller id.  A table with fewer than ``k`` other vectors gives them all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clickshare.session import work_root

BITS, SEGMENT_BITS = 64, 8
SEGMENTS = BITS // SEGMENT_BITS
BLOCK_CODES = 4096
NEIGHBOURS = 10


def binary_codes(vectors: DataFrame, id_column: str, vector_column: str, seed: int = 3) -> DataFrame:
    """``id`` and 64-bit ``code`` of each vector: on which side of 64 random planes it lies."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.zeros((0, BITS))
        for batch in batches:
            codes = []
            for vector in batch.column(1).to_pylist():
                x = np.array([v or 0.0 for v in vector])
                if len(x) != len(planes):
                    planes = np.random.default_rng(seed).standard_normal((len(x), BITS))
                codes.append(np.packbits(np.einsum("i,ij->j", x, planes) > 0).view(np.int64)[0])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.int64())], names=["id", "code"])

    usable = vectors.where(F.col(id_column).isNotNull() & (F.size(vector_column) > 0))
    return usable.select(F.col(id_column).cast("long"), vector_column).mapInArrow(encode, "id long, code long")


def _segments(code: str) -> Column:
    value = [F.struct(F.lit(i).alias("segment"), F.shiftrightunsigned(code, i * SEGMENT_BITS).bitwiseAND(
        F.lit((1 << SEGMENT_BITS) - 1)).cast("int").alias("value")) for i in range(SEGMENTS)]
    return F.explode(F.array(*value))


def _measure(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each query and block of codes, the ``k`` nearest codes of the block."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column("codes")
            sizes = np.diff(listed.offsets.to_numpy())
            line = np.repeat(np.arange(len(sizes)), sizes)
            code, first_id = (x.to_numpy() for x in listed.flatten().flatten())
            query = batch.column("query_code").to_numpy()[line]
            distance = np.bitwise_count((code ^ query).view(np.uint64)).astype(np.int32)
            order = np.lexsort((first_id, distance, line))
            place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            best = order[place < k]
            yield pa.RecordBatch.from_arrays(
                [batch.column("query_id").take(pa.array(line[best])), batch.column("query_code").take(pa.array(line[best])),
                 pa.array(code[best]), pa.array(first_id[best]), pa.array(distance[best])],
                names=["query_id", "query_code", "code", "first_id", "distance"])

    return measure


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest other rows of ``codes`` for each query, both with ``id`` and ``code``.

    Returns ``query_id``, ``neighbour_id``, ``distance`` (differing bits) and ``rank`` from 1.
    """
    work_root(codes.sparkSession)
    wanted = k + 1  # a query finds itself too
    by_id = W.partitionBy("code").orderBy("id")
    least = (codes.distinct().withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= wanted)
             .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint())
    blocks = max(1, least.count() >> SEGMENT_BITS) // BLOCK_CODES + 1
    index = (least.select("code", F.col("ids")[0].alias("first_id"), _segments("code").alias("s"))
             .groupBy("s.segment", "s.value", F.pmod(F.xxhash64("code"), F.lit(blocks)).alias("block"))
             .agg(F.collect_list(F.struct("code", "first_id")).alias("codes")).checkpoint())
    open_queries = queries.distinct().select(F.col("id").alias("query_id"), F.col("code").alias("query_code")).checkpoint()
    rank = W.partitionBy("query_id", "query_code").orderBy("distance", "first_id")
    found = done = None
    for radius in range(SEGMENT_BITS + 1):
        flips = [sum(1 << bit for bit in bits) for bits in combinations(range(SEGMENT_BITS), radius)]
        probes = (open_queries.select("*", _segments("query_code").alias("s"))
                  .select("query_id", "query_code", "s.segment", "s.value", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
                  .withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))))
        new = (probes.join(index, ["segment", "value"]).select("query_id", "query_code", "codes")
               .mapInArrow(_measure(wanted), "query_id long, query_code long, code long, first_id long, distance int"))
        found = new if found is None else found.join(open_queries, ["query_id", "query_code"], "left_semi").union(new)
        found = (found.distinct().withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= wanted)
                 .drop("rank").checkpoint())
        covered = SEGMENTS * (radius + 1) - 1
        sure = found.where(F.col("distance") <= covered).groupBy("query_id", "query_code").agg(
            F.count(F.lit(1)).alias("n")).where(F.lit(radius == SEGMENT_BITS) | (F.col("n") >= wanted))
        finished = found.join(sure, ["query_id", "query_code"], "left_semi")
        done = finished if done is None else done.union(finished)
        open_queries = open_queries.join(sure, ["query_id", "query_code"], "left_anti").checkpoint()
        if open_queries.isEmpty():
            break
    by_distance = W.partitionBy("query_id", "query_code").orderBy("distance", "neighbour_id")
    return (done.join(least, "code").select("query_id", "query_code", "distance", F.explode("ids").alias("neighbour_id"))
            .where("neighbour_id <> query_id").withColumn("rank", F.row_number().over(by_distance))
            .where(F.col("rank") <= k).select("query_id", "neighbour_id", "distance", "rank"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest codes of every fiftieth vector, searched among all vectors."""
    work_root(spark)
    codes = binary_codes(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding").checkpoint()
    return nearest_codes(codes, codes.where("id % 50 = 0"))
