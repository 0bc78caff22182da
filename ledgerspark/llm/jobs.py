"""Language-model data jobs over the tables of a folder: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (bpe, embedding_dedup, exact_dedup, language_id, mixing, packing, pii, quality, simhash, source_audit,
               suffix_dedup, token_shards, vector_codes)


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents have exactly the same text, and which of them stays."""
    return exact_dedup.label_copies(_documents(spark, base_dir))


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every document's token ids to binary shards, then read each back by its key."""
    read = token_shards.read_all(token_shards.write_shards(_documents(spark, base_dir)))
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1 takes."""
    return mixing.mix_sizes(_documents(spark, base_dir))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    return language_id.identify(_documents(spark, base_dir))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The expected grade of every document: 0 if toxic, 1 if poor, 2 if good."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    grades = labels.select("doc_id", F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1).alias("grade"))
    return quality.grade_documents(_documents(spark, base_dir), grades)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one holds too."""
    return suffix_dedup.remove_repeats(_documents(spark, base_dir))


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary and decode it again."""
    return bpe.round_trip(_documents(spark, base_dir))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most three bits."""
    return simhash.near_groups(_documents(spark, base_dir))


def near_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return embedding_dedup.near_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"), 0.9)


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds email, IP, card and phone data."""
    return pii.find_personal_data(_documents(spark, base_dir))


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each source apart."""
    return source_audit.audit_sources(_documents(spark, base_dir))


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding as four codebook entries, with the error that this costs."""
    table, books = vector_codes.compress(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    return table.withColumn("codebooks_sha256", F.lit(vector_codes.codebook_digest(books)))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document stands in training sequences of 1024 tokens."""
    return packing.pack_documents(_documents(spark, base_dir))
