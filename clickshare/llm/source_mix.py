"""Mix sources to target weights, using DataFrame operations only.

Each source has a weight and so a target share of all words.  No document may
be repeated more than ``MAX_REPEATS`` times, so a source's target stops at that
many times its size and the others share the excess by weight.  The words are
dealt out in equal blocks: Sainte-Laguë apportionment gives each source a whole
number of blocks, and then each shard of a source.  Within a shard documents
stand in a seeded random order and the first blocks of that order are taken,
after as many full passes over the shard as its quota holds.

Odd input: NULL text has no words; NULL is a source of its own, listed last.
Repeated rows count like any others.  A source without words gets none, and an
empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clickshare.llm.columns import keeps_columns
from clickshare.session import work_root

BLOCK_WORDS = 16
SHARD_DOCUMENTS = 2_000
MAX_REPEATS = 3
SEED = 1
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add each source's ``target`` words from ``source_size`` and ``weight``.

    A target is ``min(max_repeats * source_size, level * weight)`` at the one
    level where the targets add up to all words.  Sources are met in the order in
    which a rising level fills them, so running sums find that level.
    """
    everyone = W.partitionBy()
    filled = everyone.orderBy("fills_at", "source").rowsBetween(W.unboundedPreceding, 0)
    room, weight, total = F.col("room"), F.col("weight"), F.sum("source_size").over(everyone)
    used_when_full = F.sum(room).over(filled) + F.col("fills_at") * (
        F.sum(weight).over(everyone) - F.sum(weight).over(filled))
    capped = F.col("capped")
    level = ((total - F.sum(F.when(capped, room).otherwise(0)).over(everyone))
             / F.nullif(F.sum(F.when(capped, 0).otherwise(weight)).over(everyone), F.lit(0)))
    return (sources.withColumn("room", max_repeats * F.col("source_size").cast("double"))
            .withColumn("fills_at", room / weight)
            .withColumn("capped", used_when_full <= total)
            .withColumn("target", F.when(capped, room).otherwise(level * weight))
            .drop("room", "fills_at", "capped"))


def apportion(parts: DataFrame, within: list[str], key: str, weight: str, seats: str) -> DataFrame:
    """Deal whole ``seats`` of each group to its parts in proportion to ``weight``, as ``quota``.

    Sainte-Laguë: the next seat goes to the highest ``weight / (2 * seats held + 1)``.
    Seats that any outcome near proportion includes are given at once; only about
    three quotients a part compete for the rest, however many seats there are.
    """
    group = W.partitionBy(*within)
    share = F.coalesce(F.col(weight) / F.nullif(F.sum(weight).over(group), F.lit(0)), F.lit(0.0))
    n_parts, n_seats = F.count(F.lit(1)).over(group), F.col(seats)
    held = F.floor(F.greatest(n_seats - n_parts, F.lit(0)) * share + 0.5)
    most = F.floor((n_seats + n_parts) * share + 0.5)
    started = (parts.withColumn("_share", share).withColumn("_held", held).withColumn("_most", most)
               .withColumn("_left", n_seats - F.sum("_held").over(group)))
    rivals = started.withColumn("_seat", F.explode_outer(F.when(
        F.col("_most") > F.col("_held"), F.sequence("_held", F.col("_most") - 1))))
    quotient = F.col("_share") / (2 * F.col("_seat") + 1)
    place = F.row_number().over(group.orderBy(quotient.desc_nulls_last(), key))
    won = F.col("_seat").isNotNull() & (place <= F.col("_left"))
    return (rivals.withColumn("_won", won.cast("long"))
            .groupBy(*parts.columns).agg((F.first("_held") + F.sum("_won")).alias("quota")))


def mix_sources(sized: DataFrame, sources: DataFrame, block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """How many words the mix takes of each document.

    ``sized`` has ``source`` and ``size`` and any other columns, which stay.
    ``sources`` has one row per source: ``source``, ``source_size``,
    ``n_documents`` and ``target``.  Adds ``source_size``, ``target`` and ``taken``.
    """
    sources = sources.withColumn("_blocks", F.round(F.sum("target").over(W.partitionBy()) / block_words).cast("long"))
    sources = apportion(sources, ["_blocks"], "source", "target", "_blocks").withColumnRenamed("quota", "_source_blocks")
    named = sources.select(F.col("source").alias("_source"), "source_size", "target", "_source_blocks",
                           F.ceil(F.col("n_documents") / SHARD_DOCUMENTS).alias("_shards"))
    order = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in sized.columns])
    placed = (sized.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("_order", order).withColumn("_shard", F.pmod(F.xxhash64("_order"), F.col("_shards"))))
    shards = placed.groupBy("source", "_shard", "_source_blocks").agg(F.sum("size").alias("_words"))
    quotas = apportion(shards, ["source", "_source_blocks"], "_shard", "_words", "_source_blocks").select(
        F.col("source").alias("_s"), F.col("_shard").alias("_n"), "_words",
        F.least(F.col("quota") * block_words, MAX_REPEATS * F.col("_words")).alias("_take"))
    before = F.coalesce(F.sum("size").over(
        W.partitionBy("source", "_shard").orderBy("_order").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    passes = F.coalesce(F.floor(F.col("_take") / F.nullif(F.col("_words"), F.lit(0))), F.lit(0))
    last = F.least(F.greatest(F.col("_take") - passes * F.col("_words") - F.col("_before"), F.lit(0)), F.col("size"))
    return (placed.withColumn("_before", before)
            .join(quotas, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_shard") == F.col("_n")))
            .withColumn("taken", (passes * F.col("size") + last).cast("long"))
            .select(*[F.col(f"`{c}`") for c in sized.columns], "source_size", "target", "taken"))


def source_table(sized: DataFrame) -> DataFrame:
    """Size, document count, weight (1, 2, 3, repeating by name) and target of each source."""
    rank = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_documents"))
    return capped_targets(sources.withColumn("weight", ((rank - 1) % 3 + 1).cast("double")))


@keeps_columns
def mix_documents(documents: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as it is taken, the last time perhaps only its first words.

    Columns stay; ``n_chars``, where there is one, follows the text.
    """
    work_root(documents.sparkSession)
    sized = documents.withColumn("size", word_count(F.col("text")))
    light = sized.select("source", "size", F.xxhash64(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row"))
    sources = source_table(light.drop("_row")).checkpoint()
    mixed = mix_sources(sized, sources)
    whole, rest = F.floor(F.col("taken") / F.col("size")), F.col("taken") % F.col("size")
    pieces = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    copies = F.concat(F.array_repeat(F.lit(None).cast("long"), whole.cast("int")),
                      F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<long>")))
    text = F.when(F.col("_words_kept").isNull(), F.col("text")).otherwise(
        F.array_join(F.slice(pieces, F.lit(1), F.col("_words_kept").cast("int")), ""))
    out = mixed.where("taken > 0").withColumn("_words_kept", F.explode(copies)).withColumn("text", text)
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.length("text").cast("long"))
    return out.select(*[F.col(f"`{c}`") for c in documents.columns])


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words taken of it."""
    work_root(spark)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    return mix_sources(sized, source_table(sized)).select("doc_id", "source", "size", "source_size", "target", "taken")
