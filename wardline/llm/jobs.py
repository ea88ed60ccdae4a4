"""Corpus jobs: each applies one operator to whole tables of a folder.

Every job takes a session and a folder of ``<table>.parquet`` files and returns a
DataFrame. Vocabulary files are found in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import (decontamination, exact_duplicates, extraction, fill_in_middle, importance_sampling,
                          language, near_duplicates, ngram_model, packing, sharding, token_files)
from wardline.session import work_path

SHARDS = 24
SEQUENCE_TOKENS = 2048


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(folds: int, fold: int, key: str = "doc_id") -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.encode(F.col(key).cast("string"), "UTF-8")) % folds == fold


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, with its length in code points."""
    return _table(spark, folder, "pages").select(
        "page_id", "url", extraction.extract_text(F.col("html")).alias("text")
    ).withColumn("n_chars", F.char_length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by profiles learned from two thirds of them.

    ``held_out`` marks the third that nothing was learned from, on which accuracy
    can be measured.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", held_out(3, 1).alias("held_out"))
    profiles = language.learn_profiles(docs.where(~F.col("held_out")))
    return language.predict_language(docs.drop("lang"), profiles).drop("text")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 24 contiguous shards of nearly equal bytes."""
    placed = sharding.balanced_shards(_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", F.coalesce("text_crc32", F.lit(0)).cast("long").alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2048."""
    return packing.pack_documents(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"),
                                  SEQUENCE_TOKENS).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens",
        "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains, whole or nearly whole."""
    return decontamination.find_contained_items(_table(spark, folder, "documents"),
                                                _table(spark, folder, "benchmark"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to compressed files and read them back.

    Every run writes a new folder below the shared folder.
    """
    path = work_path(spark, "tokens", spark.sparkContext.applicationId, os.urandom(8).hex())
    token_files.write_token_files(_table(spark, folder, "documents"), path, vocabulary("word_bpe_49k.json"))
    return token_files.read_token_files(spark.read.parquet(path), with_ids=False)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a language model of nine tenths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", held_out(10, 0).alias("held_out"))
    model = ngram_model.learn_bigrams(docs.where(~F.col("held_out")))
    return ngram_model.score_documents(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange every document for filling in its middle; return digests of the result and of the text rebuilt from it."""
    shaped = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return shaped.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                         digest(F.col("output")).alias("output_sha256"),
                         digest(fill_in_middle.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents, those that resemble the benchmark's texts with better chances."""
    return importance_sampling.draw_by_likeness(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of those with the same text stays."""
    return exact_duplicates.exact_duplicates(_table(spark, folder, "documents"))
