"""Approximate queries against their error bounds; column pruning from the long flags."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from wardline import jobs
from wardline.plans.study import Study


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _rank_ok(values, got, p, tolerance):
    """``got`` is one of ``values`` at a rank within ``tolerance`` of p * n (ranks from 1)."""
    n = len(values)
    return any(v == got and abs(i - p * n) <= tolerance * n + 1
               for i, v in enumerate(sorted(values), start=1))


def test_approx_lab_quantiles_within_rank_error(spark, root):
    long = [r for r in jobs.lab_values_long(spark, root).collect() if r.value is not None]
    groups = defaultdict(list)
    for r in long:
        groups[(r.usubjid[:7], r.variable)].append(r.value)
    got = jobs.approx_lab_quantiles_by_study(spark, root).collect()
    assert {(r.study, r.variable) for r in got} == set(groups)
    for r in got:
        vals = groups[(r.study, r.variable)]
        assert r.n_values == len(vals)
        for p, v in [(0.05, r.p05), (0.5, r.p50), (0.95, r.p95)]:
            assert _rank_ok(vals, v, p, 0.01)


def test_approx_outlier_bounds_within_rank_error(spark, root):
    exact = {(r.age_outlier, r.variable): r for r in jobs.vital_outlier_bounds(spark, root).collect()}
    s = Study(spark, root)
    groups = defaultdict(list)
    for r in s.measurement_values.collect():
        groups[(r.age_outlier, r.variable)].append(r.value)
    got = jobs.approx_vital_outlier_bounds(spark, root).collect()
    assert {(r.age_outlier, r.variable) for r in got} == set(exact)
    for r in got:
        vals = groups[(r.age_outlier, r.variable)]
        assert r.n_values == len(vals)
        assert _rank_ok(vals, r.lo, 0.025, 0.005) and _rank_ok(vals, r.hi, 0.975, 0.005)


def test_approx_distinct_subjects_within_five_percent(spark, root):
    rows = jobs.harmonized_treatments(spark, root).collect()
    exact = defaultdict(set)
    n_rows = defaultdict(int)
    for r in rows:
        exact[r.treatment].add(r.usubjid)
        n_rows[r.treatment] += 1
    got = jobs.approx_distinct_subjects_per_term(spark, root).collect()
    assert {r.treatment for r in got} == set(exact)
    for r in got:
        assert r.n_rows == n_rows[r.treatment]
        assert abs(r.n_subjects_approx - len(exact[r.treatment])) <= 0.05 * len(exact[r.treatment])


def test_sparse_feature_columns_from_long_flags(spark, root):
    spine = [r.usubjid for r in jobs.demographics_block(spark, root).collect()]
    preg = defaultdict(list)
    for r in jobs.pregnancy_flags(spark, root).collect():
        preg[r.usubjid].append(r.comorbid_pregnancy)
    rows = []  # (subject, pregnancy value) per patient-table row
    for s in spine:
        rows += [(s, v) for v in preg[s]] if preg[s] else [(s, None)]
    values = defaultdict(dict)
    for q in ("comorbidity_flags", "symptom_flags", "treatment_flags", "icu_treatment_flags"):
        for r in getattr(jobs, q)(spark, root).collect():
            values[r.variable][r.usubjid] = r.value
    for r in jobs.any_oxygen_flag(spark, root).collect():
        values["treat_oxygen_therapy"][r.usubjid] = r.treat_oxygen_therapy
    icu = {r.usubjid for r in jobs.icu_admission_block(spark, root).collect() if r.ever_icu}
    preg_name = "comorbid_pregnancy_y" if "comorbid_pregnancy" in values else "comorbid_pregnancy"
    if preg_name != "comorbid_pregnancy":
        values["comorbid_pregnancy_x"] = values.pop("comorbid_pregnancy")
    want = {}
    for var, by_subject in values.items():
        counted = [s for s, _ in rows if not var.startswith("icu_treat") or s in icu]
        n_null = sum(1 for s in counted if by_subject.get(s) is None)
        want[var] = (len(counted), n_null, len(counted) > 0 and 200 * n_null >= 179 * len(counted))
    n_null = sum(1 for _, v in rows if v is None)
    want[preg_name] = (len(rows), n_null, 200 * n_null >= 179 * len(rows))
    got = {r.variable: (r.n_rows, r.n_null, r.dropped)
           for r in jobs.sparse_feature_columns(spark, root).collect()}
    assert got == want
