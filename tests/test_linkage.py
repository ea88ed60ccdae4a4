"""Linking of repeated patients against a plain search over all pairs."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

from wardline.plans.linkage import chance_pairs, likely_pairs, link_repeated_patients

LABS = ["lab_a", "lab_b", "lab_c", "lab_d", "lab_e"]
SCHEMA = ("usubjid string, age double, admit_date date, sex string, ethnic string, country string, "
          + ", ".join(f"{c} double" for c in LABS))


def registrations(number, seed, values=300):
    """Made-up patients with gaps in every field."""
    rng = random.Random(seed)
    maybe = lambda value: None if rng.random() < 0.15 else value
    return [[f"P{i:04d}", maybe(float(rng.randint(1, 90))), maybe(dt.date(2020, 1, 1) + dt.timedelta(rng.randrange(500))),
             maybe(rng.choice("FM")), maybe(rng.choice("xyz")), maybe(rng.choice("ABCDE")),
             *[maybe(rng.randrange(values) / 10) for _ in LABS]] for i in range(number)]


def equal_values(a, b):
    return sum(x is not None and x == y for x, y in zip(a[6:], b[6:]))


def test_likely_pairs_are_those_of_all_pairs(spark):
    rows = registrations(250, 1, values=6)
    expected = {(a[0], b[0]) for a, b in combinations(rows, 2) if equal_values(a, b) >= 3}
    found = [tuple(r) for r in likely_pairs(spark.createDataFrame(rows, SCHEMA), LABS).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 100


def test_repeats_are_linked_and_people_who_share_values_are_not(spark):
    rows = registrations(400, 2)
    rng = random.Random(3)
    repeats, strangers = set(), set()
    for i, row in enumerate(rows[:80]):
        # Made-up second registration some days later, with one value mistyped or missing.
        again = [f"R{i:04d}", row[1], row[2] and row[2] + dt.timedelta(rng.randrange(4)), *row[3:]]
        again[rng.randrange(6, 11)] = rng.choice([None, 99.9])
        rows.append(again)
        if equal_values(row, again) >= 3:
            repeats.add((row[0], again[0]))
    for i, row in enumerate(rows[200:215]):
        # Made-up stranger with three equal values, and otherwise far apart.
        other = [f"S{i:04d}", (row[1] or 0.0) + 40, dt.date(2024, 1, 1), "F" if row[3] == "M" else "M", "w", "Z",
                 *row[6:9], 77.7, 88.8]
        rows.append(other)
        strangers.add((row[0], other[0]))
    found = {(r[0], r[1]): r[2] for r in link_repeated_patients(spark.createDataFrame(rows, SCHEMA), LABS).collect()}
    assert len(repeats) > 40 and len(repeats - set(found)) <= 2
    assert not strangers & set(found) and set(found) <= repeats
    assert all(0.5 <= p <= 1 for p in found.values())


def test_few_or_no_registrations(spark):
    nobody = spark.createDataFrame([], SCHEMA)
    assert link_repeated_patients(nobody, LABS).count() == 0
    unknown = spark.createDataFrame([["P1", *[None] * 10], ["P2", *[None] * 10]], SCHEMA)
    assert link_repeated_patients(unknown, LABS).count() == 0
    assert chance_pairs(unknown).count() == 1
