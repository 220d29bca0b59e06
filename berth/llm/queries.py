"""The corpus operations over a folder of Parquet tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.llm.chunk_reuse import encode_and_decode
from berth.llm.exact_copies import exact_duplicates
from berth.llm.exact_search import exact_neighbours
from berth.llm.lexical_search import best_documents
from berth.llm.license_scan import scan_licenses
from berth.llm.near_copies import near_duplicates
from berth.llm.quality import quality_scores
from berth.llm.sequence_packing import pack_documents
from berth.llm.shards import deal_shards
from berth.llm.target_resampling import resample
from berth.llm.token_files import read_token_files, write_token_files
from berth.llm.url_reputation import Rule, judge_pages
from berth.llm.vector_search import nearest_vectors
from berth.session import new_scratch_path
from berth.sources.tables import read_table

URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]
#: Documents with at least this chance of being good are kept.
GOOD = 0.7


def _tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row stays of every document's group of equal texts."""
    return exact_duplicates(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids to token files and list what is read back: each document's place, size and checksum."""
    path = new_scratch_path(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 4096 tokens."""
    return pack_documents(
        read_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1, with_ids=False
    ).withColumnRenamed("id", "doc_id")


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and digest of the text they decode to."""
    coded = encode_and_decode(read_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return coded.select(
        F.col("id").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return judge_pages(read_table(spark, tables_dir, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names."""
    return scan_licenses(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 16 shards with nearly equal bytes."""
    return deal_shards(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned without a fourth of the labels, which can then measure it."""
    held_out = lambda name: F.pmod(F.crc32(F.col(name).cast("string").cast("binary")), F.lit(4)) == 2
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id"))
    scores = quality_scores(read_table(spark, tables_dir, "documents"), labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")))
    return scores.select(
        F.col("id").alias("doc_id"),
        held_out("id").alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    found = nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.withColumnRenamed("id", "vec_id")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the longer documents, the likelier the more they read like the benchmark's texts."""
    drawn = resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return drawn.withColumnRenamed("id", "doc_id")


def exact_vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the largest whole-number product of every twentieth vector."""
    found = exact_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.withColumnRenamed("id", "vec_id")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item's words best."""
    found = best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
