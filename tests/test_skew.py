"""A snapshot where one subject holds about a third of the records.

Copies of one subject's intervention and symptom records (with new record
numbers) are added to the small snapshot; results must still equal the
brute-force versions.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from test_brute_force import _pandas_clinical_terms, _pandas_treatments
from wardline import jobs
from wardline.sources.schemas import DOMAIN_SCHEMAS, LOOKUP_SCHEMAS
from wardline.sources.tables import read_table, table_path

HOT = "CVRPNWA_007-000000000"


def _with_hot_subject(spark, src, dst, table, copies):
    df = read_table(spark, src, table)
    top = df.agg(F.max("recno")).first()[0] + 1
    hot = df.filter(F.col("usubjid") == HOT)
    extra = [hot.withColumn("recno", F.col("recno") + F.lit(top * (k + 1))) for k in range(copies)]
    out = df
    for e in extra:
        out = out.unionByName(e)
    out.write.parquet(table_path(dst, table))
    return out


@pytest.fixture(scope="module")
def skewed(spark, data_dir):
    import tempfile
    src = os.path.join(data_dir, "sf0.001")
    dst = tempfile.mkdtemp(prefix="wardline-skew-")
    for name in list(DOMAIN_SCHEMAS) + list(LOOKUP_SCHEMAS):
        if name in ("interventions", "symptom_history"):
            continue
        os.symlink(table_path(src, name), table_path(dst, name))
    iv = _with_hot_subject(spark, src, dst, "interventions", 6)
    share = iv.filter(F.col("usubjid") == HOT).count() / iv.count()
    sa_hot = read_table(spark, src, "symptom_history").filter(F.col("usubjid") == HOT).count()
    _with_hot_subject(spark, src, dst, "symptom_history", 20 if sa_hot else 0)
    assert share > 0.3
    return dst


def test_hot_subject_treatments(spark, skewed):
    rows = _pandas_treatments(skewed)
    got = Counter((r.usubjid, r.treatment, r.inoccur, r.indy, r.recno)
                  for r in jobs.harmonized_treatments(spark, skewed).collect())
    assert got == Counter((s, t, o, d, n) for s, t, o, d, _, n in rows)
    flags = {(r[0], r[1]): r[2] for r in jobs.treatment_flags(spark, skewed).collect()}
    hot = {k: v for k, v in flags.items() if k[0] == HOT}
    want = {}
    for s, t, o, *_ in rows:
        if s == HOT and (s, f"treat_{t}") in flags:
            want[(s, f"treat_{t}")] = want.get((s, f"treat_{t}"), False) or o
    assert hot == want


def test_hot_subject_clinical_terms(spark, skewed):
    want = _pandas_clinical_terms(skewed)
    got = {(r.usubjid, r.saterm): (r.sacat, r.saoccur, r.sastdy, r.recno, r.studyid, r.satpt)
           for r in jobs.harmonized_clinical_terms(spark, skewed).collect()}
    assert got == want


def test_hot_subject_reports_run(spark, skewed):
    dup = {r.table_name: r for r in jobs.duplicate_record_report(spark, skewed).collect()}
    assert dup["interventions"].n_rows >= dup["interventions"].n_distinct_rows
    late = {r.table_name: r for r in jobs.late_arrivals_by_domain(spark, skewed).collect()}
    assert late["interventions"].rows_checked > 0
