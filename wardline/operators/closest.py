"""Closest known term for misspelt ones, by edit distance.

Cut a known term into one part more than the edits allowed: whatever the edits
are, one part stays whole, and in the other term it stands at most that many characters
from its old place. So terms are joined on such parts, and only the pairs found are
compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bounds(length: Column, part: int, parts: int) -> tuple[Column, Column]:
    """Where one of ``parts`` nearly equal parts of a term starts, counted from zero, and its length."""
    start = F.floor(length * part / parts).cast("int")
    return start, F.floor(length * (part + 1) / parts).cast("int") - start


def _known_parts(term: Column, edits: int) -> Column:
    length = F.char_length(term)
    return F.array(*[F.struct(length.alias("length"), F.lit(i).alias("part"), term.substr(start + 1, size).alias("text"))
                     for i in range(edits + 1) for start, size in [_bounds(length, i, edits + 1)]])


def _possible_parts(term: Column, edits: int) -> Column:
    """Every piece of a term that could be an unchanged part of a known term."""
    found = []
    for longer in range(-edits, edits + 1):
        length = F.char_length(term) + longer
        for i in range(edits + 1):
            start, size = _bounds(length, i, edits + 1)
            for moved in range(-edits, edits + 1):
                piece = F.struct(length.alias("length"), F.lit(i).alias("part"),
                                 term.substr(start + moved + 1, size).alias("text"))
                fits = (length >= 0) & (start + moved >= 0) & (start + moved + size <= F.char_length(term))
                found.append(F.when(fits, piece))
    return F.array_distinct(F.array_compact(F.array(*found)))


def closest_terms(unknown: DataFrame, known: DataFrame, term: str, known_term: str, weight: str,
                  edits: int = 2) -> DataFrame:
    """For each row of ``unknown`` the closest row of ``known`` within so many ``edits``.

    An edit inserts, deletes or replaces one character. Among equally close terms the one of the
    greatest ``weight`` wins, then the first in code-point order. Adds ``distance`` and
    the columns of ``known`` to the distinct values of ``term``; terms without a close one are left out.
    """
    parts = known.withColumn("_part", F.explode(_known_parts(F.col(known_term), edits)))
    asked = unknown.select(term).distinct().withColumn("_part", F.explode(_possible_parts(F.col(term), edits)))
    pairs = asked.join(parts, "_part").drop("_part").withColumn(
        "distance", F.levenshtein(F.col(term), F.col(known_term), edits)).where("distance >= 0")
    order = F.struct("distance", (-F.col(weight)).alias("weight"), known_term)
    best = pairs.groupBy(term).agg(F.min_by(F.struct("distance", *known.columns), order).alias("_best"))
    return best.select(term, "_best.*")
