"""Sampling of documents that resemble a target collection.

Runs of words are hashed into buckets. A bucket's gain tells how much more frequent
it is in the target than in the documents; a document's weight is the sum of the
gains of its runs. Random noise of Gumbel's distribution is added to each weight:
the highest sums are then a draw without replacement in which a document's chance
grows with its likeness to the target.

The draw sorts only what it keeps. A distributed quickselect finds the last key
that belongs to it: random rows serve as pivots, the rows before, at and between
them are counted exactly, and the search goes on where the wanted place lies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardline.llm.hashing import byte_table
from wardline.llm.ranges import part_of, quantile_cuts, shuffle_parts, with_running_totals
from wardline.session import materialise

BUCKETS = 10_000
# Rows that cut the searched range in each step of the selection.
PIVOTS = 31

# Words hold ASCII letters and digits and everything beyond ASCII.
_WORDS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
# A worker remembers the buckets of so many words, each of at most so many bytes.
_REMEMBERED, _SHORT = 500_000, 24


class _Buckets(dict):
    """Bucket of each word, remembered for short ones."""

    def __missing__(self, word: bytes) -> int:
        bucket = crc32(word) % BUCKETS
        if len(word) <= _SHORT and len(self) < _REMEMBERED:
            self[word] = bucket
        return bucket


def _features(text: bytes | None, longest_run: int, known: _Buckets) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the buckets of all its runs of 1 to ``longest_run`` words."""
    words = (text or b"").translate(_WORDS).split()
    found = [np.fromiter(map(known.__getitem__, words), np.int64, len(words))]
    for length in range(2, longest_run + 1):
        runs = max(len(words) - length + 1, 0)
        found.append(np.fromiter((crc32(b" ".join(words[i:i + length])) % BUCKETS for i in range(runs)),
                                 np.int64, runs))
    return len(words), np.concatenate(found)


def bucket_counts(docs: DataFrame, text: str = "text", longest_run: int = 1) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket. Every task returns one number per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, known = np.zeros(BUCKETS, np.int64), _Buckets()
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(_features(value.as_py(), longest_run, known)[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = (docs.select(F.col(text).cast("binary")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(BUCKETS, np.int64)
    for r in rows:
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source, rounded down."""
    s_total, t_total = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_total / ((s + 1) * t_total)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _noise(key: object, seed: int) -> int:
    """Thousandths of a Gumbel-distributed number that depends on the key and the seed alone."""
    h = int.from_bytes(sha256(f"{seed}:{'' if key is None else key}".encode()).digest()[:4], "big")
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_likeness(docs: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text",
                   longest_run: int = 1, seed: int = 2024) -> DataFrame:
    """``key``, ``n_words``, ``n_features``, ``weight`` and ``score`` (weight and noise) of every row."""
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    key_type = source.schema["key"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Buckets()
        for batch in batches:
            rows = []
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                words, found = _features(value.as_py(), longest_run, known)
                weight = int(gains[found].sum())
                rows.append((words, len(found), weight, weight + _noise(name, seed)))
            numbers = np.array(rows, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c) for c in numbers.T]],
                                             ["key", "n_words", "n_features", "weight", "score"])

    return source.mapInArrow(score, f"key {key_type}, n_words long, n_features long, weight long, score long")


def _literal(row: Row, like: DataFrame) -> Column:
    return F.struct(*[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in like.schema["place"].dataType])


def kth_place(rows: DataFrame, k: int) -> Row:
    """The ``k``-th smallest value, counted from one, of the struct column ``place``, whose values all differ.

    ``rows`` is read twice in each step and should be a written table. A step narrows
    the range about :data:`PIVOTS` times, so their number grows with the
    logarithm of the row count. Only pivots and counts reach the driver.
    """
    inside, step = rows.select("place"), 0
    while True:
        step += 1
        pivots = sorted(r["place"] for r in inside.orderBy(F.xxhash64("place", F.lit(step))).limit(PIVOTS).collect())
        keys = F.array(*[_literal(p, rows) for p in pivots])
        # Even numbers stand for rows between pivots, odd ones for the pivots themselves.
        spot = (F.size(F.filter(keys, lambda p: p < F.col("place")))
                + F.size(F.filter(keys, lambda p: p <= F.col("place"))))
        counts = {r["spot"]: r["count"] for r in inside.groupBy(spot.alias("spot")).count().collect()}
        for found in sorted(counts):
            if k <= counts[found]:
                break
            k -= counts[found]
        if found % 2:
            return pivots[found // 2]
        if found:
            inside = inside.where(F.col("place") > _literal(pivots[found // 2 - 1], rows))
        if found // 2 < len(pivots):
            inside = inside.where(F.col("place") < _literal(pivots[found // 2], rows))


def draw_by_likeness(docs: DataFrame, target: DataFrame, percent: int = 10, key: str = "doc_id",
                     text: str = "text", target_text: str = "text", longest_run: int = 1, least_words: int = 20,
                     seed: int = 2024) -> DataFrame:
    """Score every document by its likeness to ``target`` and draw ``percent`` of a hundred.

    Only documents of at least ``least_words`` words can be drawn, and their
    number sets the size of the draw, rounded down. Equal scores go by the smaller
    key, null keys first, and repeated rows one by one. Returns ``key``,
    ``n_features``, ``weight``, ``score`` and ``rank``, from 1 for the highest
    score and null for rows that are not drawn. A null text has no words. An empty
    target gives every document about the same chance. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest_run), bucket_counts(target, target_text, longest_run))
    scored = materialise(score_likeness(docs, gains, key, text, longest_run, seed).withColumn(
        "place", F.struct((-F.col("score")).alias("score"), "key", F.monotonically_increasing_id().alias("row"))),
        "likeness")
    wanted = scored.where(F.col("n_words") >= least_words)
    columns = [F.col("key").alias(key), "n_features", "weight", "score"]
    k = wanted.count() * percent // 100
    if not k:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    drawn = (F.col("n_words") >= least_words) & (F.col("place") <= _literal(kth_place(wanted, k), scored))
    winners = scored.where(drawn).withColumn("lowest_first", -F.col("score"))
    cuts = quantile_cuts(winners, "lowest_first", shuffle_parts(docs.sparkSession))
    ranked = with_running_totals(winners.withColumn("part", part_of("lowest_first", cuts)), "part", ["place"],
                                 {"ahead": F.lit(1)})
    return (ranked.select(*columns, (F.col("ahead") + 1).cast("long").alias("rank"))
            .union(scored.where(~drawn).select(*columns, F.lit(None).cast("long"))))
