"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickshare.session import work_root


def _are_stars(links: DataFrame) -> bool:
    """Whether each node is either linked to one lesser node alone or only to greater ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1)))
    others = ends.groupBy("node").agg(F.sum("up").alias("up"), F.sum("down").alias("down")).where("up > 1 OR up > 0 AND down > 0")
    return others.agg(F.count(F.lit(1))).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each node in ``links`` (columns ``a`` and ``b``), as ``node`` and ``component``.

    A component is named by its least node.  Alternates two steps that link the
    neighbours of each node to the least of them: first the greater neighbours,
    then the others.  The links end up as stars around the least nodes after a
    number of rounds that grows with the logarithm of the longest path.  Only
    minima are gathered per node, so a node may have any number of neighbours.
    Links that already are such stars need no round.
    """
    work_root(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while not _are_stars(stars):
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy(F.col("a").alias("u")).agg(F.least(F.min("b"), F.col("u")).alias("m"))
        stars = both.join(least, F.col("a") == F.col("u")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = stars.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        met = stars.join(least, F.col("a") == F.col("u"))
        stars = (met.select("b", "m").union(least.select("u", "m")).toDF("a", "b").where("a <> b")
                 .distinct().checkpoint())
    return stars.toDF("node", "component").union(stars.select("b", "b").distinct())
