"""From raw documents to packed training sequences.

Each stage works on everything its predecessor kept.  Its result is written as
Parquet below ``spark.checkpoint.dir`` and read again, so a lost executor costs
no more than the running stage.  All stages but the last return documents with
the columns they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickshare.llm.near_duplicates import drop_near_duplicates
from clickshare.llm.quality_rules import keep_good_documents
from clickshare.llm.repeated_words import remove_repeated_words
from clickshare.llm.sequence_packing import pack_documents
from clickshare.llm.source_mix import mix_documents
from clickshare.session import new_work_dir


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def repeated_passage_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document already has."""
    return remove_repeated_words(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or cut down sources to their target shares."""
    return mix_documents(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_stage),
    ("near duplicates", near_duplicate_stage),
    ("repeated passages", repeated_passage_stage),
    ("source mix", mixing_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
