"""Patients who were recorded under two identifiers.

Two registrations are compared field by field. How much an agreement says is learned:
pairs brought together by chance tell how often different patients agree, and
expectation-maximisation over the likely pairs tells how often one patient's
registrations do.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.session import materialise

# Equal laboratory values that make two registrations worth comparing.
LEAST_EQUAL = 3
LEAST_PROBABILITY = 0.5
# Differences in years and in days up to which registrations are equally close; the last level is beyond.
AGE_LEVELS, DATE_LEVELS = (0.5, 1.5, 5), (0, 3, 30)
LEVELS = {"age": len(AGE_LEVELS) + 1, "admit_date": len(DATE_LEVELS) + 1, "sex": 2, "ethnic": 2, "country": 2}
# Registrations that chance brings together.
CHANCE_GROUP = 8
STEPS = 50


class Weights(NamedTuple):
    """Natural logarithms of odds: before any comparison, and what each result adds."""

    prior: float
    equal: float
    unequal: float
    levels: dict[str, list[float]]


def likely_pairs(registrations: DataFrame, values: list[str]) -> DataFrame:
    """Pairs of identifiers that agree in at least three of ``values``, each pair once.

    Registrations meet on every three values they have, so a value that many share brings
    nobody together by itself.
    """
    cells = [F.when(F.col(a).isNotNull() & F.col(b).isNotNull() & F.col(c).isNotNull(),
                    F.xxhash64(F.lit(i), a, b, c))
             for i, (a, b, c) in enumerate(combinations(values, LEAST_EQUAL))]
    met = registrations.select("usubjid", F.explode(F.array_compact(F.array(*cells))).alias("cell"))
    left, right = (met.select("cell", F.col("usubjid").alias(f"usubjid_{side}")) for side in "ab")
    return left.join(right, "cell").where("usubjid_a < usubjid_b").select("usubjid_a", "usubjid_b").distinct()


def chance_pairs(registrations: DataFrame) -> DataFrame:
    """A few random partners for every registration."""
    groups = max(1, registrations.count() // CHANCE_GROUP)
    dealt = registrations.select("usubjid", F.pmod(F.xxhash64("usubjid"), F.lit(groups)).alias("dealt"))
    left, right = (dealt.select("dealt", F.col("usubjid").alias(f"usubjid_{side}")) for side in "ab")
    return left.join(right, "dealt").where("usubjid_a < usubjid_b").drop("dealt")


def _level(difference: Column, limits: tuple) -> Column:
    level = F.when(difference.isNull(), None)
    for i, limit in enumerate(limits):
        level = level.when(difference <= limit, i)
    return level.otherwise(len(limits))


def compared(pairs: DataFrame, registrations: DataFrame, values: list[str]) -> DataFrame:
    """Add how many values are equal and unequal, and how close the other fields are; null if one is missing."""
    for side in "ab":
        pairs = pairs.join(registrations.select(F.col("usubjid").alias(f"usubjid_{side}"), F.struct(
            *LEVELS, *values).alias(side)), f"usubjid_{side}")
    a, b = F.col("a"), F.col("b")
    count = lambda same: sum((F.coalesce((a[c] == b[c]) == same, F.lit(False)).cast("int") for c in values), F.lit(0))
    return pairs.select(
        "usubjid_a", "usubjid_b", count(True).alias("equal"), count(False).alias("unequal"),
        _level(F.abs(a["age"] - b["age"]), AGE_LEVELS).alias("age"),
        _level(F.abs(F.datediff(a["admit_date"], b["admit_date"])), DATE_LEVELS).alias("admit_date"),
        *[(a[c] != b[c]).cast("int").alias(c) for c in ("sex", "ethnic", "country")])


def _patterns(pairs: DataFrame) -> pd.DataFrame:
    """Number of pairs for each result of the comparison, of which there are few whatever the number of pairs."""
    return pairs.groupBy("equal", "unequal", *LEVELS).agg(F.count(F.lit(1)).alias("n")).toPandas().astype(float)


def _shares(patterns: pd.DataFrame, n: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Share of equal values and of each level, where ``n`` pairs show each pattern; nothing is impossible."""
    equal, unequal = (float((patterns[c] * n).sum()) for c in ("equal", "unequal"))
    levels = {}
    for field, size in LEVELS.items():
        known = patterns[field].notna().to_numpy()
        counts = np.bincount(patterns[field][known].astype(int), n[known], minlength=size) + 0.5
        levels[field] = counts / counts.sum()
    return (equal + 0.5) / (equal + unequal + 1), levels


def learn_weights(likely: pd.DataFrame, chance: pd.DataFrame, registrations: int) -> Weights:
    """Fit the weights to the patterns of likely pairs, given those of chance pairs.

    All other pairs of registrations count as different patients.
    """
    other_equal, other_levels = _shares(chance, chance["n"].to_numpy())
    every_pair = registrations * (registrations - 1) / 2
    n, share = likely["n"].to_numpy(), np.ones(len(likely))
    for _ in range(STEPS):
        equal, levels = _shares(likely, n * share)
        repeated = ((n * share).sum() + 0.5) / (every_pair + 1)
        weights = Weights(float(np.log(repeated / max(1 - repeated, 1e-9))), float(np.log(equal / other_equal)),
                          float(np.log((1 - equal) / (1 - other_equal))),
                          {f: np.log(levels[f] / other_levels[f]).tolist() for f in LEVELS})
        odds = weights.prior + likely["equal"] * weights.equal + likely["unequal"] * weights.unequal
        for field, added in weights.levels.items():
            odds += likely[field].map(dict(enumerate(added))).fillna(0)
        share = 1 / (1 + np.exp(-odds.to_numpy(float).clip(-500, 500)))
    return weights


def link_repeated_patients(registrations: DataFrame, values: list[str]) -> DataFrame:
    """Pairs of registrations that are more likely one patient than two, with that probability.

    ``registrations`` has one row per ``usubjid`` with age, admit_date, sex, ethnic, country and the
    columns ``values``. Only registrations that agree in three values can be linked.
    """
    people = materialise(registrations.select("usubjid", *LEVELS, *values), "registrations")
    likely = materialise(compared(likely_pairs(people, values), people, values).where(
        F.col("equal") >= LEAST_EQUAL), "likely_pairs")
    weights = learn_weights(_patterns(likely), _patterns(compared(chance_pairs(people), people, values)), people.count())
    odds = F.lit(weights.prior) + F.col("equal") * weights.equal + F.col("unequal") * weights.unequal
    for field, added in weights.levels.items():
        odds += F.coalesce(F.get(F.array(*map(F.lit, added)), F.col(field)), F.lit(0.0))
    return likely.select("usubjid_a", "usubjid_b", (1 / (1 + F.exp(-odds))).alias("probability")).where(
        F.col("probability") >= LEAST_PROBABILITY)
