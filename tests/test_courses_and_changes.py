"""Courses over time, comparisons of pulls, adjusted odds and co-occurrence on small traced cases."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from dataclasses import replace

import numpy as np
import pytest
from helpers import by_key, frame

from wardline import jobs
from wardline.plans import courses, odds, reports
from wardline.plans.study import DEFAULT_RUN

D = dt.date


def test_episodes_join_overlapping_and_adjoining_records(spark):
    rows = [(1, "a", 1, 3), (2, "a", 2, 2), (3, "a", 4, 6), (4, "a", 8, 9), (4, "a", 8, 9), (5, "b", 1, 20),
            (6, "b", 3, 4), (7, "b", 10, None), (8, "b", 22, 5), (9, None, 0, 1), (10, "c", None, 3)]
    treat = spark.createDataFrame([(r, "s", t, a, b, True) for r, t, a, b in rows] + [(11, "s", "a", 7, 7, False)],
                                  "recno long, usubjid string, treatment string, instdy int, inendy int, inoccur boolean")
    got = {tuple(r)[1:] for r in courses.treatment_episodes(treat).collect()}
    assert got == {("a", 1, 6, 6, 3), ("a", 8, 9, 2, 1), ("b", 1, 20, 20, 3), ("b", 22, 22, 1, 1), (None, 0, 1, 2, 1)}


def test_census_counts_each_day_of_a_stay(spark):
    spine = spark.createDataFrame([("a", "X", D(2021, 3, 1)), ("b", "X", D(2021, 3, 3)), ("c", None, D(2021, 3, 9)),
                                   ("d", "X", None)], "usubjid string, country string, admit_date date")
    icu = spark.createDataFrame([("a", True, 2, 4), ("b", True, -1, 1), ("c", True, 1, 500), ("d", True, 1, 2),
                                 ("e", True, 1, 2)], "usubjid string, ever_icu boolean, hostdy int, hoendy int")
    got = {tuple(r) for r in courses.daily_icu_census(spine, icu, "2021-03-10").collect()}
    assert got == {("X", D(2021, 3, 2), 1, 1), ("X", D(2021, 3, 3), 2, 0), ("X", D(2021, 3, 4), 1, 0),
                   (None, D(2021, 3, 9), 1, 1), (None, D(2021, 3, 10), 1, 0)}


def test_cumulative_incidence_of_competing_outcomes(spark):
    exits = [(1, "death"), (1, "discharge"), (2, None), (3, "death"), (3, "transferred")]
    outcomes = spark.createDataFrame([(str(i), d, o) for i, (d, o) in enumerate(exits)],
                                     "usubjid string, dsstdy int, outcome string")
    spine = spark.createDataFrame([(str(i), "0-9") for i in range(5)], "usubjid string, slider_agegp10 string")
    got = {r["day"]: r for r in courses.outcome_cumulative_incidence(spine, outcomes).collect()}
    assert [got[d]["n_at_risk"] for d in (1, 2, 3)] == [5, 3, 2]
    assert [got[d]["n_censored"] for d in (1, 2, 3)] == [0, 1, 1]
    assert [got[d]["cum_death"] for d in (1, 2, 3)] == pytest.approx([0.2, 0.2, 0.2 + 0.6 * 0.5])
    assert got[3]["cum_discharge"] == pytest.approx(0.2)


def test_expected_deaths_sum_to_deaths(spark, medium):
    rows = jobs.standardised_mortality_by_country(spark, medium).collect()
    assert sum(r["expected_deaths"] for r in rows) == pytest.approx(sum(r["n_deaths"] for r in rows))


def test_cooccurrence_matches_counting_pairs(spark):
    draw = random.Random(3)
    people = [[draw.choice([True, False, None]) for _ in "abc"] for _ in range(60)]
    matrix = spark.createDataFrame([(str(i), *p) for i, p in enumerate(people)],
                                   "usubjid string, c boolean, a boolean, b boolean")
    got = {(r["symptom_a"], r["symptom_b"]): r for r in reports.symptom_cooccurrence(matrix).collect()}
    assert sorted(got) == [("a", "b"), ("a", "c"), ("b", "c")]
    for (x, y), row in got.items():
        pairs = [(p["cab".index(x)], p["cab".index(y)]) for p in people]
        n = [pairs.count(k) for k in itertools.product([True, False], repeat=2)]
        assert [row[c] for c in ("n_both", "n_only_a", "n_only_b", "n_neither")] == n
        told = np.array([p for p in pairs if None not in p], dtype=float)
        assert row["phi"] == pytest.approx(np.corrcoef(told.T)[0, 1])


def test_death_odds_reach_the_likelihood_maximum(spark):
    draw = random.Random(5)
    people, flags = [], []
    for i in range(400):
        age, sex, ill = draw.randint(20, 90), draw.choice(["Male", "Female"]), draw.random() < 0.4
        dies = draw.random() < 1 / (1 + math.exp(4 - 0.04 * age - 0.8 * ill))
        people.append((str(i), float(age), sex, "death" if dies else "discharge"))
        flags += [(str(i), "ill", ill), (str(i), "never_fatal", ill and not dies), (str(i), "all_yes", True)]
    table = spark.createDataFrame(people, "usubjid string, age double, sex string, outcome string")
    answers = spark.createDataFrame(flags, "usubjid string, variable string, value boolean")
    got = by_key(odds.comorbidity_death_odds(answers, ["ill", "never_fatal", "all_yes", "unanswered"],
                                             table.drop("outcome"), table.select("usubjid", "outcome")).collect(),
                 "variable")
    assert all(got[v]["odds_ratio"] is None for v in ("never_fatal", "all_yes", "unanswered"))
    assert got["unanswered"]["n_subjects"] == 0 and got["ill"]["n_subjects"] == 400
    ill = [f[2] for f in flags if f[1] == "ill"]
    x = np.array([[1, c, p[1], p[2] == "Male"] for c, p in zip(ill, people)], dtype=float)
    y = np.array([p[3] == "death" for p in people], dtype=float)
    b = np.zeros(4)
    for _ in range(30):
        risk = 1 / (1 + np.exp(-x @ b))
        information = (x * (risk * (1 - risk))[:, None]).T @ x
        b += np.linalg.solve(information, x.T @ (y - risk))
    error = math.sqrt(np.linalg.inv(information)[1, 1])
    assert got["ill"]["odds_ratio"] == pytest.approx(math.exp(b[1]))
    assert got["ill"]["ci_high"] == pytest.approx(math.exp(b[1] + 1.96 * error))


def test_equal_pulls_do_not_differ(spark, small):
    run = replace(DEFAULT_RUN, comorbidity_minimum=5, symptom_minimum=5)
    assert jobs.snapshot_changes(spark, small, run, earlier=run.pull_date).count() == 0
    drift = jobs.feature_column_drift(spark, small, run, earlier=run.pull_date).collect()
    assert drift and all(r["status"] == "kept" and r["n_before"] == r["n_after"] for r in drift)


def test_pull_date_and_minimum_change_results(spark, small):
    early = replace(DEFAULT_RUN, pull_date="2021-01-10")
    flags = [r["embargo_length"] for r in jobs.embargo_flags(spark, small, early).collect()]
    assert flags.count(True) > [r["embargo_length"] for r in jobs.embargo_flags(spark, small).collect()].count(True)
    few = replace(DEFAULT_RUN, comorbidity_minimum=2)
    assert len(jobs.comorbidity_matrix(spark, small, few).columns) > len(jobs.comorbidity_matrix(spark, small).columns)


def test_changed_and_new_patients_are_listed(spark, scratch):
    from wardline.sources.schemas import DOMAINS
    late = dt.datetime(2022, 5, 1)
    early = dt.datetime(2020, 12, 1)
    tables = {"demographics": [dict(usubjid="A_1", extracted_at=early), dict(usubjid="A_2", extracted_at=late),
                               dict(usubjid="A_3", extracted_at=early), dict(usubjid="A_3", extracted_at=late)],
              "dispositions": [dict(usubjid="A_1", dsterm="Death", extracted_at=late)]}
    for name in [*DOMAINS, "iso_countries", "country_income"]:
        frame(spark, name, tables.get(name, [])).write.parquet(f"{scratch}/{name}.parquet")
    got = {tuple(r) for r in jobs.snapshot_changes(spark, scratch).collect()}
    assert got == {("A_1", "outcome", None, "death"), ("A_2", "usubjid", None, "A_2"), ("A_3", "usubjid", "A_3", None)}
