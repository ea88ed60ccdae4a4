"""Whole-table checks against straightforward pandas versions written row by row.

The pandas versions apply the same rule data (terms, limits) with Python's
``re`` on every record, with none of the Spark plan shapes (no dictionary,
no struct aggregates), over the whole sf0.01 snapshot.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from wardline import jobs
from wardline.plans import vocabulary as V
from wardline.plans.study import Study


def _read(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _none(v):
    return None if v is None or (isinstance(v, float) and np.isnan(v)) else v


def _apply(term, stages):
    if term is None:
        return None
    for stage in stages:
        for target, kind, pattern in stage:
            if (kind == "=" and term == pattern) or (kind == "~" and re.search(pattern, term)):
                term = target
                break
    return term


def _slug(term, dash):
    if term is None:
        return None
    t = "".join(ch for ch in unicodedata.normalize("NFD", term)
                if not unicodedata.combining(ch)).lower()
    t = re.sub(r"\s*\([^)]*\)", "", t).replace(" - ", "_")
    if dash:
        t = t.replace("-", "_")
    return re.sub("/| / ", "_", t).replace(" ", "_")


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _pandas_clinical_terms(root):
    sa = _read(root, "symptom_history")
    rows = {}
    for r in sa.sort_values("recno", kind="stable").itertuples(index=False):
        cat = V.SA_CLINICAL_DIAGNOSIS if r.saterm == V.SA_CLINICAL_DIAGNOSIS else _none(r.sacat)
        if cat not in V.SA_CATEGORIES or r.saoccur not in ("Y", "N"):
            continue
        mod = _none(r.samodify)
        term = None if mod is None else (mod if mod != "" else r.saterm.upper())
        slug = _slug(_apply(term, V.CLINICAL_TERM_STAGES), dash=False)
        occ = r.saoccur == "Y"
        key = (r.usubjid, slug)
        best = rows.get(key)
        # earliest yes row, else earliest row (file order is recno order)
        if best is None or (occ and not best[1]):
            rows[key] = (cat, occ, _none(r.sastdy), r.recno, r.studyid, _none(r.satpt))
    return rows


def test_harmonized_clinical_terms(spark, root):
    want = _pandas_clinical_terms(root)
    got = {(r.usubjid, r.saterm): (r.sacat, r.saoccur, r.sastdy, r.recno, r.studyid, r.satpt)
           for r in jobs.harmonized_clinical_terms(spark, root).collect()}
    assert got == want


def test_comorbidity_and_symptom_flags(spark, root):
    terms = _pandas_clinical_terms(root)
    ho = _read(root, "encounters")
    fup = set(ho[(ho.hoterm == V.FOLLOWUP_TERM) & (ho.hooccur == "Y")].usubjid)
    hist = {k: v for k, v in terms.items() if v[0] == V.SA_MEDICAL_HISTORY and k[1] is not None}
    common = {t for t, n in Counter(k[1] for k in hist).items() if n >= V.COMORBIDITY_MINIMUM}
    want = Counter((s, f"comorbid_{t}", v[1]) for (s, t), v in hist.items() if t in common)
    got = Counter(tuple(r) for r in jobs.comorbidity_flags(spark, root).collect())
    assert got == want

    def eligible(k, v):
        s, t = k
        return (s[:7] != V.FOLLOWUP_STUDY and t is not None and t != "covid-19_symptoms"
                and (v[0] == V.SA_ADMISSION or (v[0] == V.SA_ACUTE_ILLNESS and s in fup)))
    sym = {k: v for k, v in terms.items() if eligible(k, v)}
    common = {t for t, n in Counter(k[1] for k in sym).items() if n >= V.SYMPTOM_MINIMUM}
    want = Counter((s, f"symptoms_{t}", v[1]) for (s, t), v in sym.items() if t in common)
    got = Counter(tuple(r) for r in jobs.symptom_flags(spark, root).collect())
    assert got == want


def _pandas_treatments(root):
    iv = _read(root, "interventions")
    out = []
    cat_rules = {p: t for t, _, p in V.TREATMENT_CATEGORY_RULES[0]}
    for r in iv.itertuples(index=False):
        incat = _none(r.incat)
        if r.inpresp != "Y" or _none(r.inevintx) is None or r.inevintx == "BEFORE HOSPITAL ADMISSION":
            continue
        if incat == "MEDICAL HISTORY" or r.inoccur not in ("Y", "N"):
            continue
        mod = _none(r.inmodify)
        term = mod if mod not in (None, "") else r.intrt.upper()
        term = cat_rules.get(incat, term)
        out.append((r.usubjid, _slug(_apply(term, V.TREATMENT_STAGES), dash=True),
                    r.inoccur == "Y", _none(r.indy), _none(r.indur), r.recno))
    return out


def test_harmonized_treatments_and_flags(spark, root):
    rows = _pandas_treatments(root)
    got = Counter((r.usubjid, r.treatment, r.inoccur, r.indy, r.recno)
                  for r in jobs.harmonized_treatments(spark, root).collect())
    assert got == Counter((s, t, o, d, n) for s, t, o, d, _, n in rows)

    counts = Counter(t for _, t, *_ in rows)
    common = {t for t, n in counts.items() if n >= V.TREATMENT_MINIMUM} - set(V.TREATMENT_EXCLUDED)
    flags: dict = {}
    for s, t, o, *_ in rows:
        if t in common:
            flags[(s, f"treat_{t}")] = flags.get((s, f"treat_{t}"), False) or o
    got = {(r[0], r[1]): r[2] for r in jobs.treatment_flags(spark, root).collect()}
    assert got == flags


def test_icu_treatment_flags(spark, root):
    rows = _pandas_treatments(root)
    icu = {r.usubjid: r for r in jobs.icu_admission_block(spark, root).collect()}
    starts = {s: r.hostdy for s, r in icu.items() if r.ever_icu and r.hostdy is not None}
    dated = [r for r in rows if r[3] is not None]
    counts = Counter(t for _, t, *_ in dated)
    common = {t for t, n in counts.items() if n >= V.TREATMENT_MINIMUM} - set(V.TREATMENT_EXCLUDED)
    want: dict = {}
    for s, t, o, d, *_ in dated:
        if s in starts and d >= starts[s]:
            if t in common:
                want[(s, f"icu_treat_{t}")] = want.get((s, f"icu_treat_{t}"), False) or o
            if t in V.OXYGEN_GROUP:
                k = (s, "icu_treat_oxygen_therapy")
                want[k] = want.get(k, False) or o
    got = {(r[0], r[1]): r[2] for r in jobs.icu_treatment_flags(spark, root).collect()}
    assert got == want


def test_vital_outlier_bounds_match_numpy(spark, root):
    values = jobs.vital_outlier_bounds(spark, root).collect()
    trimmed = jobs.trim_vital_outliers(spark, root)
    s = Study(spark, root)
    long = s.measurement_values.toPandas()
    for r in values:
        grp = long[(long.variable == r.variable)
                   & (long.age_outlier.isna() if r.age_outlier is None
                      else long.age_outlier == r.age_outlier)].value.to_numpy()
        lo, hi = np.quantile(grp, [0.025, 0.975])
        assert r.n_values == len(grp)
        assert abs(r.lo - lo) < 1e-9 and abs(r.hi - hi) < 1e-9
    assert trimmed.count() == len(long)
