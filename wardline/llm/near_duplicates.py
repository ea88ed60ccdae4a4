"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds, for each of 64 bits, the majority over the hashes of a
text's word shingles, so texts that share most shingles differ in few bits.
Fingerprints that differ in few bits are found through an embedding: the 64
bits form 32 segments, and each segment is mapped to its number of one bits.
The Manhattan distance between two such count vectors never exceeds the number
of differing bits. The segments form groups, the sides of a grid. Two vectors
at distance ``d`` agree entirely in all but ``d`` groups, so they share a cell
of the grid in at least one choice of the remaining groups. Candidates are
joined on these cells, bounded by their Manhattan distance and verified bit by
bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.components import connected_components
from wardline.llm.hashing import byte_table
from wardline.session import materialise

# Groups kept equal in each choice, at least; more give smaller cells but more of them.
EQUAL_GROUPS = 3
# Unrelated fingerprints that may share a cell on average.
CELL_ROWS = 4

_LOWER = byte_table(b"")
_HASHED_AT_ONCE = 1 << 18


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """Fingerprint one text, as a signed 64-bit integer.

    Words are separated by ASCII white space, A-Z are lower-cased and repeated
    shingles count each time. A text with fewer words is one shingle; one
    without words, or null, has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    ends = ends[min(shingle_words, len(words)) - 1:]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(ends), _HASHED_AT_ONCE):
        spans = zip(starts[i:i + _HASHED_AT_ONCE].tolist(), (ends[i:i + _HASHED_AT_ONCE] - 1).tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big", signed=True)


def with_simhash(docs: DataFrame, text: str = "text", output: str = "simhash",
                 shingle_words: int = 4) -> DataFrame:
    """Add the fingerprint of every whole text as a 64-bit integer."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(output, fingerprint(F.col(text)))


def _segment_counts(bits: Column) -> Column:
    """Counts of ones of the 32 two-bit segments, each written in unary (00, 01 or 11).

    In this form the Manhattan distance is the number of differing bits.
    """
    low = F.lit(0x5555555555555555)
    next_bit = F.shiftrightunsigned(bits, 1)
    either, both = bits.bitwiseOR(next_bit).bitwiseAND(low), bits.bitwiseAND(next_bit).bitwiseAND(low)
    return either.bitwiseOR(F.shiftleft(both, 1))


def _group_masks(groups: int) -> list[int]:
    """Signed bit masks of the groups of segments, as equal in size as 32 segments allow."""
    masks = []
    for segments in np.array_split(np.arange(32), groups):
        mask = sum(3 << (2 * int(s)) for s in segments)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def groups_kept_equal(rows: int, max_distance: int) -> int:
    """How many groups to keep equal so that cells stay small among so many fingerprints.

    The count of ones in two random bits tells one and a half bits, 48 in all segments.
    """
    equal = EQUAL_GROUPS
    while rows > CELL_ROWS * 2 ** (48 * equal / (equal + max_distance)) and equal + max_distance < 32:
        equal += 1
    return equal


def similar_fingerprints(fingerprints: DataFrame, bits: str, max_distance: int,
                         equal_groups: int = EQUAL_GROUPS) -> DataFrame:
    """Pairs of distinct fingerprints that differ in at most ``max_distance`` bits.

    ``fingerprints`` must hold each value of ``bits`` once. Returns the columns
    of both rows, prefixed ``left_`` and ``right_``; each pair comes once. The
    pairs are the same whatever ``equal_groups``, which sets the size of cells.
    """
    masks = _group_masks(max_distance + equal_groups)
    counts = _segment_counts(F.col(bits))
    choices = [(sum(1 << g for g in chosen), sum(masks[g] for g in chosen))
               for chosen in combinations(range(len(masks)), equal_groups)]
    cells = fingerprints.withColumn("counts", counts).withColumn("cell", F.explode(F.array(*[
        F.struct(F.lit(chosen).alias("groups"), F.col("counts").bitwiseAND(F.lit(mask)).alias("value"))
        for chosen, mask in choices]))).select("*", "cell.groups", "cell.value").drop("cell")
    left, right = (cells.select([F.col(c).alias(side + c) for c in cells.columns])
                   for side in ("left_", "right_"))
    apart = F.col("left_counts").bitwiseXOR(F.col("right_counts"))
    # A pair may share several cells; it is kept only in the one of its first equal groups.
    first_cell = F.lit(True)
    for g, mask in enumerate(masks):
        bit = F.lit(1 << g)
        first_cell &= ((F.col("left_groups").bitwiseAND(bit) != 0) | (bit > F.col("left_groups"))
                       | (apart.bitwiseAND(F.lit(mask)) != 0))
    # Every fingerprint lies in many cells, which Spark does not count in when it chooses a side to broadcast.
    return left.join(right.hint("merge"), (F.col("left_groups") == F.col("right_groups"))
                     & (F.col("left_value") == F.col("right_value"))
                     & (F.col(f"left_{bits}") < F.col(f"right_{bits}"))
                     & (F.bit_count(apart) <= max_distance)
                     & (F.bit_count(F.col(f"left_{bits}").bitwiseXOR(F.col(f"right_{bits}"))) <= max_distance)
                     & first_cell).select([side + c for side in ("left_", "right_")
                                           for c in fingerprints.columns])


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Fingerprint and component of every document.

    Two documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; a component is what such links connect and is named
    by its smallest key. Returns ``key``, ``simhash`` and ``component``, one row
    per row of ``docs``. Equal texts share a fingerprint and enter the join
    once. Texts without words have fingerprint zero and are linked like any
    other. Other columns of ``docs`` are ignored.
    """
    marked = materialise(with_simhash(docs.select(F.col(key).alias("key"), F.col(text).alias("text")),
                                      shingle_words=shingle_words).drop("text"), "simhash")
    return _with_component(marked, max_distance).select(F.col("key").alias(key), "simhash", "component")


def _with_component(marked: DataFrame, max_distance: int) -> DataFrame:
    """Add the smallest ``key`` among the rows whose ``simhash`` is linked to a row's own."""
    first = materialise(marked.groupBy("simhash").agg(F.min("key").alias("first")), "fingerprints")
    pairs = similar_fingerprints(first, "simhash", max_distance, groups_kept_equal(first.count(), max_distance))
    linked = connected_components(pairs.select("left_first", "right_first"))
    named = (first.join(linked, F.col("first") == F.col("node"), "left")
             .select("simhash", F.coalesce("component", "first").alias("component")))
    # One row per fingerprint is nearly as many as documents, too many to gather in the driver for a broadcast.
    return marked.join(named.hint("merge"), "simhash")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Keep one row of every near-duplicate group: that with the smallest key.

    Rows are told apart by their place in a written copy of ``docs``, so repeated
    rows and different texts of one key count as rows of their own. A row without
    a key stays only if no other row of its group has one.
    """
    rows = materialise(with_simhash(docs.select(F.struct("*").alias("document"), F.col(text).alias("text")),
                                    shingle_words=shingle_words)
                       .select("document", "simhash", F.monotonically_increasing_id().alias("row")), "documents")
    marked = rows.select("simhash", F.col("row").alias("key"), F.col("document")[key].alias("name"))
    order = F.struct(F.col("name").isNull().alias("unnamed"), "name", "key")
    kept = _with_component(marked, max_distance).groupBy("component").agg(F.min_by("key", order).alias("row"))
    return rows.join(kept, "row", "left_semi").select("document.*")
