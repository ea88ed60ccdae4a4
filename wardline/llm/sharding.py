"""Contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.ranges import part_of, quantile_cuts, shuffle_parts, with_running_totals
from wardline.session import materialise

# Stored beside every text: its key.
KEY_BYTES = 8


def balanced_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Assign every document to one of ``shards`` contiguous ranges of keys.

    A document's size is the UTF-8 length of its text plus the key's eight
    bytes; a null text has length zero. Sizes are summed in key order from
    totals per part of the keys, and the sum is cut at equal targets: a document
    belongs to the shard that holds its middle byte. A shard therefore misses
    its target by at most one document's size. Rows with equal keys are ordered
    by their content. Returns ``key``, ``size``, ``text_crc32`` (null for a null
    text), ``shard`` and ``slot``, the position in the shard counted from zero.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    cuts = quantile_cuts(docs, key, shuffle_parts(spark))
    sizes = materialise(docs.select(
        F.col(key).alias("key"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + KEY_BYTES).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        part_of(key, cuts).alias("part")), "sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 1
    placed = with_running_totals(sizes, "part", ["key", "text_crc32", "size"],
                                 {"start": F.col("size"), "position": F.lit(1)})
    middle = (F.col("start") + F.col("size") / 2) / F.lit(float(total))
    placed = materialise(placed.withColumn(
        "shard", F.least(F.floor(middle * shards), F.lit(shards - 1)).cast("int")), "shards")
    firsts = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("key").alias(key), "size", "text_crc32", "shard",
        (F.col("position") - F.col("first")).alias("slot"))
