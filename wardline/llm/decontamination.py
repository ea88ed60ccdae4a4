"""Search for short benchmark items inside long documents.

Similarity search by MinHash compares sets of like size, but an item is a tiny
part of a document. So items are partitioned by size, and for each partition the
documents are read through overlapping windows of twice the partition's largest
item: any passage as long as an item lies whole within one window. An item whose
signature agrees with that of a window in any place is a candidate, and its
containment in the whole document is then computed exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.hashing import WORDS_BY_PUNCTUATION, blocks, shingle_hashes, word_hashes

# With 64 hash functions, a window that holds an item of the least size of its partition at
# containment 0.8 is missed with a probability below 0.00001.
HASH_FUNCTIONS = 64
# Items sent to the executors at once; more items take further passes over the documents.
ITEMS_PER_PASS = 50_000
# Characters of documents searched together, which take some 80 bytes each.
_AT_ONCE = 1 << 19

_SEEDS = np.random.default_rng(20).integers(1 << 63, size=(2, HASH_FUNCTIONS), dtype=np.uint64)
_XOR, _ODD = _SEEDS[0], _SEEDS[1] | np.uint64(1)

Finder = Callable[[list[str | None]], Iterator[tuple[int, int, float]]]


class Partition(NamedTuple):
    """Items of similar size, with each hash function's minima in ascending order."""

    width: int              # shingles of the largest item: a power of two
    minima: np.ndarray      # [function, rank]
    items: np.ndarray       # [function, rank]: position of the item


def _hashed(shingles: np.ndarray, function: int) -> np.ndarray:
    return (shingles ^ _XOR[function]) * _ODD[function]


def index_items(shingles: list[np.ndarray]) -> list[Partition]:
    """Sketch the items and partition them by size; items without shingles are left out."""
    by_width: dict[int, list[int]] = {}
    for item, own in enumerate(shingles):
        if len(own):
            by_width.setdefault(1 << (len(own) - 1).bit_length(), []).append(item)
    partitions = []
    for width, items in sorted(by_width.items()):
        minima = np.array([[_hashed(shingles[i], k).min() for i in items] for k in range(HASH_FUNCTIONS)])
        order = np.argsort(minima, axis=1)
        partitions.append(Partition(width, np.take_along_axis(minima, order, 1), np.array(items)[order]))
    return partitions


def _candidates(shingles: np.ndarray, first: np.ndarray, partition: Partition) -> np.ndarray:
    """Pairs (document, item) whose signatures agree in some window."""
    counts = np.diff(first)
    steps = -(-counts // partition.width)
    owner = np.repeat(np.arange(len(counts)), steps)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(steps) - steps, steps)
    starts = first[:-1][owner] + step * partition.width
    same_document = owner[:-1] == owner[1:]
    found = [np.zeros((0, 2), np.int64)]
    for k in range(HASH_FUNCTIONS):
        windows = np.minimum.reduceat(_hashed(shingles, k), starts)
        windows[:-1] = np.where(same_document, np.minimum(windows[:-1], windows[1:]), windows[:-1])
        low = np.searchsorted(partition.minima[k], windows)
        hits = np.flatnonzero(partition.minima[k][np.minimum(low, len(partition.items[k]) - 1)] == windows)
        number = np.searchsorted(partition.minima[k], windows[hits], "right") - low[hits]
        rank = np.repeat(low[hits], number) + np.arange(number.sum()) - np.repeat(
            np.cumsum(number) - number, number)
        found.append(np.stack([np.repeat(owner[hits], number), partition.items[k][rank]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def _wanted(items: DataFrame, item_key: str, item_text: str) -> Iterator[pa.Table]:
    """Keys and texts of the items, in parts of about :data:`ITEMS_PER_PASS`."""
    passes = max(1, ceil(items.count() / ITEMS_PER_PASS))
    wanted = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text"))
    for number in range(passes):
        yield wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).toArrow()


def _short_items(words: np.ndarray, first: np.ndarray, shingle_words: int) -> dict[int, dict[int, list[int]]]:
    """Items with fewer words than a shingle, by their number of words and the hash of them all."""
    found: dict[int, dict[int, list[int]]] = {}
    for length in range(1, shingle_words):
        hashes, starts = shingle_hashes(words, first, length)
        for item in np.flatnonzero(np.diff(first) == length).tolist():
            found.setdefault(length, {}).setdefault(int(hashes[starts[item]]), []).append(item)
    return found


def _finder(items: pa.Table, shingle_words: int, least_containment: float, with_short: bool) -> Finder:
    """A function that finds (text, item, containment) in a list of texts, by their positions."""
    item_words = word_hashes(items.column("text").to_pylist(), WORDS_BY_PUNCTUATION)
    short = _short_items(*item_words, shingle_words) if with_short else {}
    hashes, first = shingle_hashes(*item_words, shingle_words)
    shingles = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
    partitions = index_items(shingles)

    def find(texts: list[str | None]) -> Iterator[tuple[int, int, float]]:
        for some in blocks(texts, _AT_ONCE):
            words = word_hashes(texts[some], WORDS_BY_PUNCTUATION)
            for length, wanted in short.items():
                runs, first = shingle_hashes(*words, length)
                at = np.flatnonzero(np.isin(runs, np.fromiter(wanted, np.uint64, len(wanted))))
                docs = np.searchsorted(first, at, "right") - 1
                for doc, run in sorted(set(zip(docs.tolist(), runs[at].tolist()))):
                    yield from ((some.start + doc, item, 1.0) for item in wanted[run])
            own, first = shingle_hashes(*words, shingle_words)
            for doc, item in (pair for p in partitions if len(own) for pair in _candidates(own, first, p).tolist()):
                shared = np.isin(shingles[item], own[first[doc]:first[doc + 1]]).mean()
                if shared >= least_containment:
                    yield some.start + doc, item, float(shared)

    return find


def find_contained_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                         item_key: str = "item_id", item_text: str = "text", shingle_words: int = 5,
                         least_containment: float = 0.8) -> DataFrame:
    """Find every item that a document contains, whole or nearly whole.

    An item is contained if at least ``least_containment`` of its distinct
    shingles of ``shingle_words`` words occur in the document. Words are
    lower-cased in A-Z and separated by white space and ASCII punctuation.
    An item with fewer words is contained if they occur in the document one after
    the other. Items and documents without words, or null, match nothing. Returns
    ``key``, ``item_key`` and ``containment``, one row per pair; repeated rows
    of either table repeat their pairs. Other columns are ignored.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = [_pairs(source, some, _finder(some, shingle_words, least_containment, with_short=True))
             for some in _wanted(items, item_key, item_text)]
    return reduce(DataFrame.union, found).toDF(key, item_key, "containment")


def _pairs(source: DataFrame, items: pa.Table, find: Finder) -> DataFrame:
    key_type = source.schema["key"].dataType.simpleString()
    item_keys = items.column("item").combine_chunks()
    item_type = "long" if pa.types.is_integer(item_keys.type) else "string"
    if item_type == "long":
        item_keys = item_keys.cast(pa.int64())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(find(batch.column(1).to_pylist()))
            if rows:
                doc, item, shared = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc)), item_keys.take(pa.array(item)), pa.array(shared)],
                    ["key", "item", "containment"])

    return source.mapInArrow(search, f"key {key_type}, item {item_type}, containment double")


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item_text: str = "text",
                      shingle_words: int = 5, least_containment: float = 0.8) -> DataFrame:
    """Keep the documents that contain no item, by the rule of :func:`find_contained_items`.

    Items with fewer words than a shingle drop nothing, since such phrases occur
    anywhere. Every row is judged by its own text, so null and repeated keys do no harm,
    and no row is shuffled. Documents with a null or short text stay.
    """
    for some in _wanted(items, item_text, item_text):
        docs = docs.where(~_contains_any(_finder(some, shingle_words, least_containment, with_short=False))(F.col(text)))
    return docs


def _contains_any(find: Finder) -> Callable[[Column], Column]:
    @F.pandas_udf("boolean")
    def contains(texts: pd.Series) -> pd.Series:
        hit = np.zeros(len(texts), bool)
        hit[[doc for doc, _, _ in find(texts.tolist())]] = True
        return pd.Series(hit)

    return contains
