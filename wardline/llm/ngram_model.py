"""Interpolated modified Kneser-Ney language model over pairs of words.

Spark counts words and word pairs; the counts are stored as sorted arrays of
hashes and word numbers, which the scoring tasks map into memory. A word's
number is its rank among the hashes of all training words, so a pair is one
64-bit integer and no two pairs collide.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.hashing import WORDS_BY_SPACE, blocks, word_hashes
from wardline.llm.mapped_tables import MappedTable, Shard, write_shard
from wardline.session import materialise, work_path

# The token that closes every text and stands before its first word.
END_HASH = 1
# Tokens counted in a task before the counts go to the shuffle; rows of a stored array.
COUNTED_AT_ONCE = 1 << 21
SHARD_ROWS = 1 << 20


class Discounts(NamedTuple):
    """Taken from counts of one, two, and three or more."""

    one: float
    two: float
    more: float

    def of(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts >= 3, self.more, np.where(counts == 2, self.two, self.one)) * (counts > 0)


class BigramModel(NamedTuple):
    """Counts in sorted arrays, and what follows from them for all texts."""

    words: MappedTable        # hash, n
    contexts: MappedTable     # by word number: followers' total, and how many follow once, twice, more often
    preceding: MappedTable    # by word number: how many different words precede it
    pairs: MappedTable        # pair, n
    tokens: int
    pair_discounts: Discounts
    word_discounts: Discounts
    unseen_share: float       # of the lower order, spread evenly over all words and one unseen word

    @property
    def distinct(self) -> int:
        return int(self.words.offsets[-1])


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text's words followed by an end, and the number of each token's text."""
    words, first = word_hashes(texts, WORDS_BY_SPACE)
    ends = first[1:]
    tokens = np.insert(words.view(np.int64), ends, END_HASH)
    return tokens, np.repeat(np.arange(len(texts)), np.diff(first) + 1)


def _counted(batches: Iterator[pa.RecordBatch], keys_of) -> Iterator[pa.RecordBatch]:
    """Count keys over many texts before they are shuffled."""
    held, size = [], 0

    def counts() -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n.astype(np.int64))], ["key", "n"])

    for batch in batches:
        texts = batch.column(0).to_pylist()
        for some in blocks(texts):
            held.append(keys_of(texts[some]))
            size += len(held[-1])
            if size >= COUNTED_AT_ONCE:
                yield counts()
                held, size = [], 0
    if held:
        yield counts()


def _written(batches: Iterator[pa.RecordBatch], folder: str, add) -> Iterator[pa.RecordBatch]:
    """Write each shard of rows (shard, key, sums), sorted by both, and pass on what ``add`` makes of it."""
    held, current = [], None

    def close() -> Iterator[pa.RecordBatch]:
        if held:
            yield from add(folder, *map(np.concatenate, zip(*held)))

    for batch in batches:
        shards, *columns = (c.to_numpy() for c in batch.columns)
        cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                if shards[a] != current:
                    yield from close()
                    held, current = [], shards[a]
                held.append([c[a:b].copy() for c in columns])
    yield from close()


# Followers of a word: all, and how many different ones follow once, twice or more often.
_FOLLOWERS = ("n", "once", "twice", "more")
_OUTPUT = "kind string, path string, key long, n long, once long, twice long, more long"


def _rows(kind: str, path: str | None, **columns: np.ndarray) -> pa.RecordBatch:
    """Rows to pass on: sums by key, or a written array with its first key and number of rows."""
    size = len(columns["key"])
    values = [pa.array(columns[c]) if c in columns else pa.nulls(size, pa.int64()) for c in ("key", *_FOLLOWERS)]
    return pa.RecordBatch.from_arrays([pa.array([kind] * size), pa.array([path] * size, pa.string()), *values],
                                      ["kind", "path", "key", *_FOLLOWERS])


def _write_sums(kind: str, *names: str):
    """Store keys and their sums, in four bytes each where they fit."""
    def add(folder: str, keys: np.ndarray, *sums: np.ndarray) -> Iterator[pa.RecordBatch]:
        small = {c: v.astype(np.uint32) if v.max() < 1 << 32 else v for c, v in zip(names, sums)}
        shard = write_shard(folder, {"key": keys, **small})
        yield _rows(kind, shard.path, key=np.array([shard.first]), n=np.array([shard.rows]))
    return add


def _write_pairs(folder: str, pairs: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Store pairs; pass on what they add to the sums of their first and of their second words.

    Rows of kind ``times`` tell how many pairs occur once to four times.
    """
    yield from _write_sums("pairs", "n")(folder, pairs, n)
    first = pairs >> 32
    starts = np.flatnonzero(np.diff(first, prepend=-1))
    sums = zip(_FOLLOWERS, (n, n == 1, n == 2, n >= 3))
    yield _rows("contexts", None, key=first[starts],
                **{c: np.add.reduceat(v.astype(np.int64), starts) for c, v in sums})
    words, preceding = np.unique(pairs & 0xFFFFFFFF, return_counts=True)
    yield _rows("preceding", None, key=words, n=preceding)
    yield _rows("times", None, key=np.arange(1, 5), n=np.array([(n == c).sum() for c in range(1, 5)]))


def _store(sums: DataFrame, shard, shards: int, folder: str, add) -> DataFrame:
    """Add up rows by key, sort them in Spark and write them shard by shard."""
    names = [c for c in sums.columns if c not in ("shard", "key")]
    summed = (sums.withColumn("shard", shard.cast("int")).repartitionById(shards, F.col("shard"))
              .groupBy("shard", "key").agg(*[F.sum(c).alias(c) for c in names]).sortWithinPartitions("shard", "key"))
    return materialise(summed.mapInArrow(lambda batches: _written(batches, folder, add), _OUTPUT), "arrays")


def _store_by_word(sums: DataFrame, distinct: int, folder: str, kind: str) -> MappedTable:
    """Store sums by word number; every word has a row, so that its number is also its place."""
    shards = max(1, ceil(distinct / SHARD_ROWS))
    names = [c for c in sums.columns if c != "key"]
    return _table(_store(sums, F.floor(F.col("key") * F.lit(shards) / F.lit(max(distinct, 1))), shards, folder,
                         _write_sums(kind, *names)), kind)


def _table(written: DataFrame, kind: str) -> MappedTable:
    return MappedTable([Shard(r["path"], r["key"], r["n"])
                        for r in written.where(F.col("kind") == kind).collect()])


def pair_shards(tokens: int, distinct: int, common: dict[int, int]) -> np.ndarray:
    """First pair of every shard, so that none holds many more than ``SHARD_ROWS`` pairs.

    Words are dealt evenly. Those in ``common``, with their number of
    occurrences, have shards of their own, cut by the second word.
    """
    shards = max(1, ceil(tokens / 2 / SHARD_ROWS))
    starts = {ceil(i * distinct / shards) << 32 for i in range(shards)}
    for word, n in common.items():
        parts = ceil(min(n, distinct) / SHARD_ROWS)
        starts |= {word << 32 | ceil(i * distinct / parts) for i in range(parts)} | {(word + 1) << 32}
    return np.array(sorted(starts), np.int64)


def _discounts(times: dict[int, int]) -> Discounts:
    """Modified Kneser-Ney discounts from how many counts are one, two, three and four."""
    n1, n2, n3, n4 = (times.get(c) or 0 for c in range(1, 5))
    share = n1 / (n1 + 2 * n2) if n1 else 0.5
    estimates = [c - (c + 1) * share * b / a if a and b else share * c
                 for c, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return Discounts(*[min(max(e, 0.01 * c), 0.99 * c) for c, e in zip((1, 2, 3), estimates)])


def learn_bigrams(docs: DataFrame, text: str = "text") -> BigramModel:
    """Count all words and pairs of neighbouring words of all texts.

    Words are separated by ASCII white space and lower-cased in A-Z. Each text
    closes with an end token; a null text is that token alone.
    """
    spark = docs.sparkSession
    folder = work_path(spark, "ngrams")
    texts = docs.select(F.col(text).alias("text"))
    counts = materialise(texts.mapInArrow(
        lambda batches: _counted(batches, lambda t: _tokens(t)[0]), "key long, n long"
    ).groupBy("key").agg(F.sum("n").alias("n")), "words")
    distinct, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    bits = ceil(distinct / SHARD_ROWS).bit_length()
    by_hash = F.shiftright("key", 64 - bits)
    words = _table(_store(counts, by_hash, 1 << bits, folder, _write_sums("words", "n")), "words")

    def pairs_of(some: list[str | None]) -> np.ndarray:
        numbers = _numbers(words, _tokens(some)[0])
        # Every text starts after an end token, and so does the first of the block.
        return np.concatenate([numbers[-1:], numbers[:-1]]) << 32 | numbers

    often = counts.where(F.col("n") >= SHARD_ROWS).orderBy("key").toPandas()
    numbers = words.find(often["key"].to_numpy(np.int64), "key")
    starts = pair_shards(tokens, distinct, dict(zip(numbers.tolist(), often["n"].tolist())))

    def counted_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _counted(batches, pairs_of):
            shard = np.searchsorted(starts, batch.column(0).to_numpy(), "right") - 1
            yield pa.RecordBatch.from_arrays([pa.array(shard.astype(np.int32)), *batch.columns], ["shard", "key", "n"])

    written = _store(texts.mapInArrow(counted_pairs, "shard int, key long, n long"), F.col("shard"), len(starts),
                     folder, _write_pairs)
    times = {r["key"]: r["n"] for r in written.where("kind = 'times'").groupBy("key")
             .agg(F.sum("n").alias("n")).collect()}
    followers = written.where("kind = 'contexts'").select("key", F.col("n").alias("total"), *_FOLLOWERS[1:])
    contexts = _store_by_word(followers, distinct, folder, "contexts")
    ends = written.where("kind = 'preceding'").select("key", "n")
    preceding = _store_by_word(ends, distinct, folder, "preceding")
    pairs = _table(written, "pairs")
    by_preceding = {r["n"]: r["count"] for r in ends.groupBy("key").agg(F.sum("n").alias("n"))
                    .select(F.least("n", F.lit(5)).alias("n")).groupBy("n").count().collect()}
    lower = _discounts(by_preceding)
    taken = sum(by_preceding.get(c, 0) * d for c, d in ((1, lower.one), (2, lower.two)))
    taken += sum(by_preceding.get(c, 0) for c in (3, 4, 5)) * lower.more
    return BigramModel(words, contexts, preceding, pairs, int(tokens), _discounts(times), lower,
                       taken / int(pairs.offsets[-1]) if tokens else 1.0)


def _numbers(words: MappedTable, tokens: np.ndarray) -> np.ndarray:
    """Word numbers of tokens, -1 for words that were not learned."""
    keys, which = np.unique(tokens, return_inverse=True)
    return words.find(keys, "key")[which]


def score_texts(model: BigramModel, texts: list[str | None]) -> dict[str, np.ndarray]:
    """Score each text: its tokens, how many were learned, and log10 probabilities.

    ``base_score`` uses word frequencies alone, each raised by 0.1. ``score`` is
    the model's.
    """
    tokens, owner = _tokens(texts)
    numbers = _numbers(model.words, tokens)
    distinct, which = np.unique(numbers, return_inverse=True)
    frequency = model.words.take(distinct, "n")
    base = np.log10((frequency + 0.1) / (model.tokens + 0.1 * (model.distinct + 1)))
    preceding = model.preceding.take(distinct, "n")
    kinds = max(int(model.pairs.offsets[-1]), 1)
    lower = ((preceding - model.word_discounts.of(preceding)) / kinds
             + model.unseen_share / (model.distinct + 1))
    total = model.contexts.take(distinct, "total")
    left = sum(d * model.contexts.take(distinct, c)
               for d, c in zip(model.pair_discounts, ("once", "twice", "more")))
    backoff = np.where(total > 0, left / np.maximum(total, 1), 1.0)
    before = np.concatenate([which[-1:], which[:-1]])
    pairs, pair = np.unique(before * len(distinct) + which, return_inverse=True)
    a, b = distinct[pairs // len(distinct)], distinct[pairs % len(distinct)]
    known = (a >= 0) & (b >= 0)
    rows = np.full(len(pairs), -1, np.int64)
    rows[known] = model.pairs.find(a[known] << 32 | b[known], "key")
    there = rows >= 0
    n = np.zeros(len(pairs))
    n[there] = model.pairs.take(rows[there], "n")
    first, second = pairs // len(distinct), pairs % len(distinct)
    likely = ((n - model.pair_discounts.of(n)) / np.maximum(total[first], 1) + backoff[first] * lower[second])
    add = lambda values: np.bincount(owner, values, minlength=len(texts))
    return {"n_tokens": np.bincount(owner, minlength=len(texts)),
            "n_known": add(frequency[which] > 0).astype(np.int64),
            "base_score": add(base[which]), "score": add(np.log10(likely)[pair])}


def score_documents(docs: DataFrame, model: BigramModel, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` to every row.

    Perplexity is ``10 ** (-score / n_tokens)``. A null text is the end token
    alone. Existing columns of these names are replaced.
    """
    added = ["n_tokens", "n_known", "base_score", "score"]

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def scored(column: pd.Series) -> pd.DataFrame:
        texts = column.tolist()
        parts = [pd.DataFrame(score_texts(model, texts[some])) for some in blocks(texts)]
        return pd.concat(parts) if parts else pd.DataFrame({c: [] for c in added})

    found = docs.select(F.struct(*[c for c in docs.columns if c not in added]).alias("row"),
                        scored(F.col(text)).alias("scored"))
    return found.select("row.*", "scored.*")
