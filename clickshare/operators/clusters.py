"""Grouping keys whose attribute share profiles are alike."""

from __future__ import annotations

import sys

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickshare.session import work_root

# Ship this module's code with the UDF so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Profiles live in a fixed space of hashed attribute dimensions (the hashing
# trick), so no vocabulary of attribute values is ever gathered.
PROFILE_DIMENSIONS = 1 << 18


@F.udf(VectorUDT())
def _profile_vector(indices, values):
    pairs = sorted(zip(indices, values))
    return SparseVector(PROFILE_DIMENSIONS, [int(i) for i, _ in pairs], [float(v) for _, v in pairs])


def share_profile_clusters(shares: DataFrame, k: int = 8, seed: int = 7,
                           key: str = "app_id", attr: str = "attr", share: str = "share") -> DataFrame:
    """``(app_id, cluster, n_attrs, top_attr, top_share)``: k-means over share profiles.

    Each key becomes a sparse vector of its attribute shares, the attribute
    hashed to a dimension, and vectors are compared by the cosine of their
    angle, so keys with alike audiences land near each other whatever their
    size.  There are at most ``k`` clusters.  Training is Spark ML's distributed
    k-means over profiles that are computed once; the vector of one key holds
    only that key's attributes.
    """
    hashed = (shares.select(key, attr, share,
                            F.pmod(F.xxhash64(attr), F.lit(PROFILE_DIMENSIONS)).cast("int").alias("_dim")))
    summary = hashed.groupBy(key).agg(F.max_by(F.col(attr), F.col(share)).alias("top_attr"),
                                      F.max(share).alias("top_share"), F.count(F.lit(1)).alias("n_attrs"))
    dims = hashed.groupBy(key, "_dim").agg(F.sum(share).alias("_w"))
    per_key = dims.groupBy(key).agg(F.collect_list("_dim").alias("_i"), F.collect_list("_w").alias("_v"))
    vectors = (per_key.withColumn("features", _profile_vector("_i", "_v")).drop("_i", "_v")
               .join(summary, on=key, how="inner"))
    work_root(shares.sparkSession)
    vectors = vectors.checkpoint()
    model = KMeans(k=k, seed=seed, distanceMeasure="cosine", featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select(key, F.col("cluster").cast("int").alias("cluster"), "n_attrs",
                                           "top_attr", "top_share")
