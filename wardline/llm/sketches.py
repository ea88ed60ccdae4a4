"""Document fingerprints: the smallest hashes of a text's word shingles.

A sketch is an ascending array of at most ``SKETCH_SIZE`` hashes. It is an
unbiased sample of the distinct shingles, the same for equal sets, and the sketch
of a whole follows from the sketches of its parts. All functions are SQL
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(hashes), 1, size)


def shingle_hashes(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Distinct hashes of all runs of ``shingle_words`` lower-cased words.

    Words are separated by white space. A text with fewer words is one shingle;
    one without words, or null, has none.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")
    # A one-element array binds the words to a name, so that they are split only once.
    return F.flatten(F.transform(F.array(words), lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>"))
                                 .otherwise(F.array_distinct(F.transform(
                                     F.sequence(F.lit(1), F.greatest(F.size(w) - shingle_words + 1, F.lit(1))),
                                     lambda i: F.xxhash64(F.slice(w, i, shingle_words)))))))


def sketch(text: Column, size: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Sketch of a whole text."""
    return _smallest(shingle_hashes(text, shingle_words), size)


def merge(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Sketch of the union of two sets of shingles."""
    return _smallest(F.array_union(a, b), size)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all of both; 1 for two empty sets."""
    union = merge(a, b, size)
    common = F.size(F.array_intersect(F.array_intersect(union, a), b))
    return F.when(F.size(union) == 0, 1.0).otherwise(common / F.size(union))


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below the sketch's size."""
    share = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` has none."""
    common = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A sketch as base64 text of its 64-bit hashes."""
    return F.base64(F.unhex(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")))
