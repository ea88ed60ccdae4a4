"""Closest known terms against a comparison with every known term."""

from __future__ import annotations

import random

import pytest

from wardline.operators.closest import closest_terms
from wardline.plans.symptoms import closest_known_terms


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_search_equals_a_comparison_with_all_terms(spark, edits):
    rng = random.Random(edits)
    word = lambda: "".join(rng.choice("abé𝄞 ") for _ in range(rng.randint(0, 9)))
    known = {word(): rng.randint(1, 3) for _ in range(150)} | {"a long note " * 30: 1}
    asked = sorted({word() for _ in range(150)} | {"a long nte " + "a long note " * 29, ""})
    found = {r["t"]: (r["distance"], r["k"]) for r in closest_terms(
        spark.createDataFrame([(t,) for t in asked + asked[:5]], "t string"),
        spark.createDataFrame(list(known.items()), "k string, n int"), "t", "k", "n", edits).collect()}
    best = {t: min((edit_distance(t, k), -n, k.encode(), k) for k, n in known.items()) for t in asked}
    assert found == {t: (b[0], b[3]) for t, b in best.items() if b[0] <= edits}


def test_known_terms_and_terms_with_a_rule_are_left_alone(spark):
    known = spark.createDataFrame([("COUGH", 5, "COUGH"), ("HEADACHE", 2, "HEADACHE")],
                                  "raw_term string, n_rows long, canonical string")
    # SHIVERING holds a pattern of the rules.
    asked = spark.createDataFrame([("COUGH",), ("COUHG",), ("SHIVERING",), ("HEDACHE",), ("XYLOPHONE",)], "t string")
    found = {tuple(r) for r in closest_known_terms(known, asked, "t").collect()}
    assert found == {("COUHG", "COUGH", 2, "COUGH"), ("HEDACHE", "HEADACHE", 1, "HEADACHE")}
