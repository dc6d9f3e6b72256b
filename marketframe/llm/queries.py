"""Ready-made jobs: each applies one text operator to the tables below a folder.

Every job has the signature ``job(spark, data_dir)``; ``data_dir`` holds
``documents``, ``labels``, ``conversations`` and ``embeddings`` as Parquet.  Tokenizer files are
looked up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (bpe, clustering, mixing, near_dedup, personal_data, quality, substring_dedup, token_counts,
               token_files, toxicity, whitening)

#: Id that ends each document in token files.
END_ID = 2
#: Tokens that fit a training sequence.
MOST_TOKENS = 1024


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file; a missing setting is an error."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or drop every document by the fixed rules and the trained classifier."""
    documents = table(spark, data_dir, "documents")
    model = quality.train_quality(documents, table(spark, data_dir, "labels"))
    return quality.quality_rules(documents, model)


def held_out() -> Column:
    """One id in five, by checksum; their labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and mark those held out of training."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity(documents, table(spark, data_dir, "labels"), ~held_out())
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix of sources takes from every document."""
    sized = table(spark, data_dir, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.systematic_copies(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate personal data in every document."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    # The function takes the span alone: Spark would hand the place in the array to a second parameter.
    counts = [F.size(F.filter("base_spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(personal_data.KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(personal_data.span_list("base_spans").cast("binary"), 256).alias("base_sha256"),
        personal_data.span_list("spans").alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of 13 words that an earlier document has too."""
    return substring_dedup.remove_repeated_passages(table(spark, data_dir, "documents"), full=False)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the word-level tokenizer and decode it again."""
    return bpe.encode_texts(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), full=False)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose pairs of neighbouring words are at least 80 % alike."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"), size=2)


def token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and list where each lies."""
    return token_files.read_token_files(token_files.write_token_files(
        table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), END_ID))


def token_counts_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's tokens and mark those that don't fit a training sequence."""
    counted = token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of every embedding along the eight main directions, uncorrelated and of variance 1."""
    return whitening.whiten(table(spark, data_dir, "embeddings"), components=8, steps=1024, origin=100_000)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every embedding in one of 16 clusters."""
    return clustering.cluster_vectors(table(spark, data_dir, "embeddings"))
