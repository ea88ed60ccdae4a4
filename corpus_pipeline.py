"""Pipeline from raw documents to packed training sequences.

Each stage reads what the one before it kept. All but the last return whole
documents, with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import decontamination, jobs, language, near_duplicates, packing
from wardline.session import materialise

# Below this cosine a text resembles no known language. The cosine of any text is off by 0.03 or so.
LEAST_LIKENESS = 0.05
# A text with fewer different letter triples may score that low in its own language, and is kept. With
# this many, texts in a known language score above 0.4.
LEAST_VARIETY = 80


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, and longer ones that resemble none of the labelled languages."""
    found = language.predict_language(docs, language.learn_profiles(docs), with_variety=True)
    return found.where((F.col("lang_pred") != language.UNDETERMINED)
                       & ((F.col("score") >= LEAST_LIKENESS) | (F.col("variety") < LEAST_VARIETY))
                       ).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group whose fingerprints are linked."""
    return near_duplicates.drop_near_duplicates(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.drop_contaminated(docs, benchmark).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of all remaining documents into training sequences.

    Each row holds the ``ids`` of one piece and its place in its sequence.
    """
    return packing.pack_documents(docs, jobs.vocabulary("byte_bpe_50k.json"), jobs.SEQUENCE_TOKENS, keep_ids=True)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, writing the result of each."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
