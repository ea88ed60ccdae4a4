"""Matched controls, hazards, values around treatments, pathways and shared tables against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import chain, combinations

import numpy as np
import pytest

from helpers import frame
from wardline import jobs
from wardline.plans import hazard, matching, sharing
from wardline.plans.courses import respiratory_support_pathways
from wardline.plans.responses import labs_around_treatment_start

PEOPLE = ("usubjid string, sex string, country string, region string, age double, admit_date date, "
          "slider_agegp10 string")


def people(spark, number, seed):
    rng = random.Random(seed)
    rows = [(f"S{i:04d}", rng.choice(["Male", "Female", None]), rng.choice(["Chile", "Peru", None]), "Americas",
             rng.choice([None, *[40 + x / 2 for x in range(30)]]),
             rng.choice([None, *[dt.date(2020, 3, 1) + dt.timedelta(x) for x in range(0, 100, 3)]]),
             rng.choice(["40-49", "50-59"])) for i in range(number)]
    return rows, spark.createDataFrame(rows, PEOPLE)


def test_controls_are_matched_as_by_going_through_all_pairs(spark):
    rows, spine = people(spark, 300, 1)
    rng = random.Random(2)
    icu = {r[0]: rng.random() < 0.4 for r in rows if rng.random() < 0.8}
    usable = [r for r in rows if None not in r]
    pairs = sorted((abs(int(a[4]) - int(b[4])), abs((a[5] - b[5]).days), a[0], b[0]) for a in usable for b in usable
                   if icu.get(a[0]) and not icu.get(b[0]) and a[1:3] == b[1:3])
    used, expected = set(), {r[0]: (None, None, None) for r in usable if icu.get(r[0])}
    for years, days, case, control in pairs:
        if years <= 5 and days <= 30 and case not in used and control not in used:
            used |= {case, control}
            expected[case] = (control, years, days)
    found = matching.matched_icu_controls(spine, spark.createDataFrame(list(icu.items()), "usubjid string, ever_icu boolean"))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected
    assert sum(c is not None for c, *_ in expected.values()) > 20


def plain_likelihood(rows, b):
    x = np.array([r[2:] for r in rows], float) @ b
    days = np.array([r[0] for r in rows])
    return sum(x[i] - np.log(np.exp(x[days >= r[0]]).sum()) for i, r in enumerate(rows) if r[1])


def test_hazards_are_at_the_maximum_of_the_plain_likelihood(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(400):
        age, male, illnesses = rng.randint(20, 90), rng.randint(0, 1), rng.randint(0, 4)
        day = 1 + int(rng.expovariate(0.02 * np.exp(0.02 * age + 0.3 * male + 0.2 * illnesses - 1)))
        rows.append((min(day, 30), day <= 30 and rng.random() < 0.8, age, male, illnesses))
    name = lambda i: f"S{i}"
    spine = spark.createDataFrame([(name(i), float(r[2]), "Male" if r[3] else "Female") for i, r in enumerate(rows)],
                                  "usubjid string, age double, sex string")
    outcomes = spark.createDataFrame([(name(i), r[0], "death" if r[1] else None) for i, r in enumerate(rows)],
                                     "usubjid string, dsstdy int, outcome string")
    history = spark.createDataFrame([(name(i),) for i, r in enumerate(rows) for _ in range(r[4])], "usubjid string")
    found = hazard.death_hazard_model(spine, outcomes, history).collect()
    b = np.array([np.log(r["hazard_ratio"]) for r in found])
    errors = np.array([np.log(r["ci_high"] / r["ci_low"]) / 3.92 for r in found])
    assert [r["variable"] for r in found] == ["age", "male", "n_comorbidities"]
    assert {(r["n_subjects"], r["n_deaths"]) for r in found} == {(400, sum(r[1] for r in rows))}
    move = np.diag(errors * 1e-2)
    top = plain_likelihood(rows, b)
    at = lambda d: plain_likelihood(rows, b + d)
    curve = np.array([[(at(u + v) - at(u - v) - at(v - u) + at(-u - v)) / 4 for v in move] for u in move])
    assert all(abs(at(d) - at(-d)) < 1e-6 and at(d) < top for d in move)
    covariance = np.linalg.inv(-curve / np.outer(errors * 1e-2, errors * 1e-2))
    assert np.allclose(np.sqrt(np.diag(covariance)), errors, rtol=1e-3)
    # Without a death among women, and without any death, there is no finite maximum.
    for gone in ("sex = 'Female'", "true"):
        alive = spine.where(gone).select("usubjid")
        spared = outcomes.join(alive, "usubjid", "left_anti").unionByName(
            outcomes.join(alive, "usubjid").drop("outcome"), allowMissingColumns=True)
        assert {r["hazard_ratio"] for r in hazard.death_hazard_model(spine, spared, history).collect()} == {None}


def test_values_around_treatment_starts(spark):
    rng = random.Random(6)
    labs = [{"recno": i, "usubjid": f"S{rng.randint(0, 5)}", "lbtestcd": rng.choice(["CRP", "WBC", "HGB"]),
             "lbdy": rng.choice([None, *range(-2, 12)]), "lborres": rng.choice(["5", " 7.5 ", "<5", "", None, "900", "12"])}
            for i in range(400)]
    episodes = sorted({(f"S{rng.randint(0, 7)}", rng.choice("ab"), rng.randint(-3, 12)) for _ in range(60)})
    values = defaultdict(list)
    for r in labs:
        number = {"5": 5.0, " 7.5 ": 7.5, "900": 900.0, "12": 12.0}.get(r["lborres"])
        if number == 900:
            number = 0.9 if r["lbtestcd"] == "WBC" else None
        if r["lbdy"] is not None and number is not None and r["lbtestcd"] != "HGB":
            values[r["usubjid"], f"lab_{r['lbtestcd'].lower()}"].append((r["lbdy"], r["recno"], number))
    expected = set()
    for subject, treatment, start in episodes:
        for (who, variable), own in values.items():
            if who == subject:
                before = max((v for v in own if v[0] <= start), default=(None,) * 3)
                after = min((v for v in own if v[0] > start), default=(None,) * 3)
                expected.add((subject, treatment, start, variable, before[0], before[2], after[0], after[2]))
    found = labs_around_treatment_start(
        spark.createDataFrame(episodes, "usubjid string, treatment string, start_day int"),
        frame(spark, "lab_results", labs + labs[:50])).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_pathways(spark):
    episodes = [("A", "mask_oxygen_therapy", 1), ("A", "mask_oxygen_therapy", 4), ("A", "invasive_ventilation", 6),
                ("A", "extracorporeal", 6), ("A", "antibiotic", 2), ("B", "mask_oxygen_therapy", 3),
                ("C", "mask_oxygen_therapy", 9), ("D", "antibiotic", 1)]
    outcomes = [("A", "death"), ("B", "discharge"), ("D", "death")]
    found = respiratory_support_pathways(
        spark.createDataFrame(episodes, "usubjid string, treatment string, start_day int"),
        spark.createDataFrame(outcomes, "usubjid string, outcome string"))
    assert {tuple(r) for r in found.collect()} == {
        ("mask_oxygen_therapy > extracorporeal+invasive_ventilation", 1, 1, 0), ("mask_oxygen_therapy", 2, 0, 1)}


@pytest.fixture(scope="module")
def shared(spark):
    rows, spine = people(spark, 250, 9)
    rng = random.Random(10)
    icu = {r[0]: rng.random() < 0.5 for r in rows[::2]}
    outcomes = {r[0]: rng.choice(["death", "discharge", "went home to Mr X", None]) for r in rows[::3]}
    tables = (spark.createDataFrame(list(icu.items()), "usubjid string, ever_icu boolean"),
              spark.createDataFrame(list(outcomes.items()), "usubjid string, outcome string"))
    return rows, spine, icu, outcomes, tables


def test_dashboard_counts(spark, shared):
    rows, spine, icu, outcomes, (icu_table, outcome_table) = shared
    symptomatic = spark.createDataFrame([(r[0], True) for r in rows[::5]], "usubjid string, symptomatic boolean")
    expected = Counter()
    for i, r in enumerate(rows):
        own = (r[6], r[2], r[1], icu.get(r[0]), True if i % 5 == 0 else None, r[5] and r[5].strftime("%m-%Y"))
        for chosen in chain.from_iterable(combinations(range(6), n) for n in range(7)):
            key = (",".join(sharing.FILTERS[k] for k in chosen), *[own[k] if k in chosen else None for k in range(6)])
            expected[key, "n"] += 1
            expected[key, outcomes.get(r[0])] += 1
    found = sharing.dashboard_filter_counts(spine, icu_table, symptomatic, outcome_table).collect()
    assert {(tuple(r[:7]), *r[7:]) for r in found} == {
        (key, n, expected[key, "death"], expected[key, "discharge"]) for (key, kind), n in expected.items() if kind == "n"}


def test_shared_patients_are_never_alone(spark, shared):
    rows, spine, icu, outcomes, (icu_table, outcome_table) = shared
    late = dt.date(2020, 6, 1)
    embargo = spark.createDataFrame([(r[0], r[5] and r[5] > late) for r in rows], "usubjid string, embargo_length boolean")
    left, expected = [r for r in rows if r[5] and r[5] <= late], Counter()
    shown = {1: lambda r: (r[6], r[1], r[2], r[3], r[5].strftime("%m-%Y")), 2: lambda r: (r[6], r[1], None, r[3], "2020"),
             3: lambda r: (r[6], r[1], None, None, "2020")}
    for level, fields in shown.items():
        sizes = Counter(map(fields, left))
        for r in left:
            if sizes[fields(r)] >= 5:
                outcome = outcomes.get(r[0])
                expected[(level, *fields(r), icu.get(r[0]), outcome if outcome in ("death", "discharge") else None)] += 1
        left = [r for r in left if sizes[fields(r)] < 5]
    found = sharing.shareable_patient_extract(spine, embargo, icu_table, outcome_table)
    assert "usubjid" not in found.columns and Counter(tuple(r) for r in found.collect()) == expected
    assert {k[0] for k in expected} >= {1, 2}


def test_jobs_run_on_whole_tables(spark, small):
    around = jobs.labs_around_treatment_start(spark, small)
    assert around.where("day_before > start_day or day_after <= start_day").isEmpty() and not around.isEmpty()
    everybody = jobs.demographics_block(spark, small).count()
    counts = jobs.dashboard_filter_counts(spark, small).groupBy("filters").sum("n_subjects").collect()
    assert len(counts) == 64 and {r[1] for r in counts} == {everybody}
    assert jobs.shareable_patient_extract(spark, small).count() <= everybody
