"""Exact duplicates, found without shuffling the texts of all documents.

Every partition puts the fingerprints of its texts into counting quotient filters,
one for each range of fingerprints. Filters of one range are merged, which adds
up how often each fingerprint occurs in the whole table. A text whose fingerprint
occurs once has no duplicate. Only the others are compared, byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm import quotient_filter
from wardline.llm.hashing import byte_table
from wardline.session import materialise

# Fingerprints that a merged filter holds on average, and that a task collects before it builds filters.
FILTER_ROWS = 1 << 21
COLLECTED = 1 << 20

_LOWER = byte_table(b"")
_FILTER = ("slice long, bits int, quotient_bits int, slots int, occupied binary, run_ends binary, "
           "remainders binary, counted binary, counts binary")


def _normalised(texts: pa.Array) -> Iterator[bytes]:
    """Texts with A-Z in lower case; null counts as empty."""
    return ((value.as_py() or b"").translate(_LOWER) for value in texts)


def _fingerprint(digest: bytes, bits: int) -> int:
    return int.from_bytes(digest[:8], "big") >> (64 - bits)


def _signed(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.astype(np.uint64).view(np.int64)


def fingerprint_rows(docs: DataFrame, key: str, text: str, bits: int) -> DataFrame:
    """``key``, SHA-256 ``digest`` of the normalised text and ``fingerprint``, its leading bits, of every row."""
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    key_type = source.schema["key"].dataType.simpleString()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [sha256(t).digest() for t in _normalised(batch.column(1))]
            own = np.array([_fingerprint(d, bits) for d in digests], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary()), pa.array(_signed(own))],
                                             ["key", "digest", "fingerprint"])

    return source.mapInArrow(mark, f"key {key_type}, digest binary, fingerprint long")


def partition_filters(fingerprints: DataFrame, bits: int, slice_bits: int) -> DataFrame:
    """Counting filters of each partition of a column of fingerprints, one per slice of their leading bits."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch.column(0).to_numpy().view(np.uint64))
            size += len(held[-1])
            if size >= COLLECTED:
                yield filters(np.concatenate(held))
                held, size = [], 0
        if size:
            yield filters(np.concatenate(held))

    def filters(own: np.ndarray) -> pa.RecordBatch:
        distinct, counts = np.unique(own, return_counts=True)
        rest = bits - slice_bits
        slices = (distinct >> np.uint64(rest)).astype(np.int64) if slice_bits else np.zeros(len(distinct), np.int64)
        starts = np.flatnonzero(np.diff(slices, prepend=-1))
        inner = distinct & np.uint64((1 << rest) - 1)
        return pa.RecordBatch.from_pylist([
            {"slice": int(slices[a]), **quotient_filter.build(inner[a:b], counts[a:b], rest)._asdict()}
            for a, b in zip(starts, [*starts[1:], len(slices)])], schema=schema)

    schema = pa.schema([("slice", pa.int64()), ("bits", pa.int32()), ("quotient_bits", pa.int32()),
                        ("slots", pa.int32()), *[(n, pa.binary()) for n in quotient_filter.CountingFilter._fields[3:]]])
    return fingerprints.mapInArrow(collect, _FILTER)


def repeated_fingerprints(filters: DataFrame) -> DataFrame:
    """Merge the filters of each slice and return every ``fingerprint`` that was counted more than once."""
    def merged(name: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        whole = quotient_filter.merge([quotient_filter.CountingFilter(*row) for row in
                                       rows.drop(columns="slice").itertuples(index=False, name=None)])
        found, counts = quotient_filter.contents(whole)
        prefix = np.uint64(int(name[0]) << whole.bits) if name[0] else np.uint64(0)
        return pd.DataFrame({"fingerprint": _signed(found[counts > 1] | prefix)})

    return filters.groupBy("slice").applyInPandas(merged, "fingerprint long")


def _distinct_texts(docs: DataFrame, text: str, bits: int) -> DataFrame:
    """``fingerprint``, ``digest`` and bytes of the normalised texts, each once per batch of rows."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(dict.fromkeys(_normalised(batch.column(0))))
            digests = [sha256(t).digest() for t in texts]
            own = np.array([_fingerprint(d, bits) for d in digests], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_signed(own)), pa.array(digests, pa.binary()), pa.array(texts, pa.binary())],
                ["fingerprint", "digest", "text"])

    return docs.select(F.col(text).cast("binary")).mapInArrow(
        read, "fingerprint long, digest binary, text binary")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", fingerprint_bits: int = 64) -> DataFrame:
    """Tell for every row which row of its text stays: the one with the largest key.

    Texts are equal if their bytes are, after lower-casing A-Z; null counts as
    empty. Returns ``key``, ``keep_id`` (key of the row that stays),
    ``group_size`` (rows with that text), ``kept`` and ``text_sha256`` of the
    normalised text. Exactly one row per text is kept: null keys yield to all
    others, and of repeated rows one stays. Shorter fingerprints make smaller
    filters and more comparisons, not other results. Other columns are ignored.
    """
    rows = materialise(fingerprint_rows(docs, key, text, fingerprint_bits)
                       .withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    slice_bits = min(ceil(rows.count() / FILTER_ROWS).bit_length(), fingerprint_bits - 1)
    repeated = materialise(repeated_fingerprints(
        partition_filters(rows.select("fingerprint"), fingerprint_bits, slice_bits)), "repeated")
    # Each digest must stand for one text; were it ever to cover two, the job would fail rather than merge them.
    texts = _distinct_texts(docs, text, fingerprint_bits).join(repeated, "fingerprint", "left_semi")
    compared = (texts.groupBy("digest", "text").agg(F.lit(1).alias("one")).groupBy("digest").agg(F.sum("one").alias("texts"))
                .where(F.when(F.col("texts") == 1, True).otherwise(F.raise_error(F.lit("one digest, two texts"))))
                .select("digest"))
    groups = (rows.join(repeated, "fingerprint", "left_semi").groupBy("digest")
              .agg(F.count("*").alias("size"), F.max(F.struct("key", "row")).alias("last"))
              .where("size > 1").join(compared, "digest"))
    return rows.join(materialise(groups, "groups"), "digest", "left").select(
        F.col("key").alias(key), F.when(F.col("size").isNull(), F.col("key")).otherwise(F.col("last.key")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("last.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
