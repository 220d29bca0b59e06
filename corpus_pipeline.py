"""From raw documents to packed training sequences, stage by stage.

Documents of poor quality go first, then all but one of equal texts, then all but
one of each group of near-duplicates; what is left is packed into sequences.
Every stage is written to the shared folder and read again by the next, so a
lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.llm.exact_copies import exact_duplicates
from berth.llm.near_copies import near_duplicates
from berth.llm.quality import quality_scores
from berth.llm.sequence_packing import pack_documents
from berth.llm.stages import keep_documents, keep_one_per_group
from berth.session import stored
from berth.sources.tables import read_table

#: Documents with at least this chance of being good stay.
GOOD = 0.5


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labelled ones, doesn't reject."""
    labels = read_table(spark, sf_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    return keep_documents(docs, quality_scores(docs, labels).where(F.col("score") >= GOOD))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest id."""
    return keep_one_per_group(docs, lambda rows, key: exact_duplicates(rows, key).where("kept"), largest=True)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return keep_one_per_group(docs, lambda rows, key: near_duplicates(rows, key).where("id = component_id"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 4096 tokens: every document's pieces with their ids and places.

    A sequence is the ids of its pieces, in the order of their offsets.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer, end_id=1).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", dissimilar_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
