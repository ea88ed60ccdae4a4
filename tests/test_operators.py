"""Generic operators on small frames built here (values made up for the tests)."""

from __future__ import annotations

from pyspark.sql import functions as F

from wardline.functions.rules import rules
from wardline.operators.cleaning import filter_records, project, study_from_subject
from wardline.operators.dictionary import harmonize_terms
from wardline.operators.joins import attach_subject_flag, events_from_start, merge_blocks
from wardline.operators.ranking import keep_common_terms, latest_record, preferred_record
from wardline.operators.reshape import (distinct_keys, drop_sparse_columns, frequency_table,
                                        missingness_profile, pivot_features, unpivot_features)


def test_harmonize_terms_keeps_rows_and_nulls(spark):
    df = spark.createDataFrame([("a", "Cough x"), ("b", None), ("c", "FEVER (mild)"), ("d", "Cough x")],
                               "id string, term string")
    stages = [rules("COUGH", "~^Cough"), rules("HISTORY OF FEVER", "~FEVER")]
    got = {r.id: r.slug for r in harmonize_terms(df, "term", stages, "slug",
                                                 slug_profile="clinical_term").collect()}
    assert got == {"a": "cough", "b": None, "c": "history_of_fever", "d": "cough"}
    canon = {r.id: r.term for r in harmonize_terms(df, "term", stages, "term").collect()}
    assert canon == {"a": "COUGH", "b": None, "c": "HISTORY OF FEVER", "d": "COUGH"}


def test_filters_projection_and_study(spark):
    df = spark.createDataFrame([("CVZXZMV_1", "Y", None), ("CORE_001", "N", "MEDICAL HISTORY"),
                                ("XX_1", None, "OTHER"), ("YY_1", "Y", "OTHER")],
                               "usubjid string, a string, cat string")
    kept = filter_records(df, include={"a": ["Y"]}, exclude={"cat": ["MEDICAL HISTORY"]},
                          keep_null=["cat"])
    assert sorted(r.usubjid for r in kept.collect()) == ["CVZXZMV_1", "YY_1"]
    strict = filter_records(df, exclude={"cat": ["MEDICAL HISTORY"]})
    assert sorted(r.usubjid for r in strict.collect()) == ["XX_1", "YY_1"]
    studies = [r.study for r in study_from_subject(df).orderBy("usubjid").collect()]
    assert studies == ["CORE_00", "CVZXZMV", "XX_1", "YY_1"]
    assert project(df, drop_prefixes=["ca"], rename={"a": "answer"}).columns == ["usubjid", "answer"]


def test_profiles_and_pruning(spark):
    df = spark.createDataFrame([(None, 1, True), (None, None, True), (1, 2, None)],
                               "treat_a int, treat_b int, icu_treat_c boolean")
    prof = {r.variable: (r.n_null, r.null_share_rounded)
            for r in missingness_profile(df, ["treat_"]).collect()}
    assert prof == {"treat_a": (2, 0.67), "treat_b": (1, 0.33)}
    rows = [(None,)] * 9 + [(1,)]
    sparse = spark.createDataFrame(rows, "treat_x int").withColumn("treat_y", F.lit(1))
    assert drop_sparse_columns(sparse, ["treat_"]).columns == ["treat_y"]


def test_reshaping_and_counts(spark):
    long = spark.createDataFrame([("A", "x", 1.0), ("A", "y", None), ("B", "x", 3.0), ("B", "x", 3.0)],
                                 "usubjid string, variable string, value double")
    wide = pivot_features(long, "usubjid", "variable", "value", ["x", "y", "z"])
    assert sorted(map(tuple, wide.collect())) == [("A", 1.0, None, None), ("B", 3.0, None, None)]
    back = unpivot_features(wide, ["usubjid"], ["x", "y", "z"])
    assert back.count() == 6 and back.filter("value is null").count() == 4
    assert distinct_keys(long, ["usubjid"]).count() == 2
    freq = {(r.usubjid, r.variable): r.n for r in frequency_table(long, ["usubjid", "variable"]).collect()}
    assert freq == {("A", "x"): 1, ("A", "y"): 1, ("B", "x"): 2}
    common = keep_common_terms(long, "variable", 3)
    assert sorted(r.usubjid for r in common.collect()) == ["A", "B", "B"]


def test_joins(spark):
    a = spark.createDataFrame([("A", 1), ("B", 2)], "usubjid string, a int")
    b = spark.createDataFrame([("B", 20), ("C", 30)], "usubjid string, b int")
    merged = {r.usubjid: (r.a, r.b) for r in merge_blocks([a, b]).collect()}
    assert merged == {"A": (1, None), "B": (2, 20), "C": (None, 30)}
    flags = spark.createDataFrame([("C", True)], "usubjid string, flag boolean")
    attached = {r.usubjid: r.flag for r in attach_subject_flag(a, flags).collect()}
    assert attached == {"A": None, "B": None, "C": True}
    events = spark.createDataFrame([("A", 1), ("A", 5), ("B", None), ("C", 9)], "usubjid string, day int")
    periods = spark.createDataFrame([("A", 3), ("B", 1), ("C", None)], "usubjid string, start int")
    kept = [(r.usubjid, r.day) for r in events_from_start(events, periods, "day", "start").collect()]
    assert kept == [("A", 5)]


def test_record_choices(spark):
    df = spark.createDataFrame([("A", 1, 2, True), ("A", 2, None, True), ("A", 3, 2, False),
                                ("B", 4, None, False), ("B", 5, None, True)],
                               "k string, recno long, day int, flag boolean")
    latest = {r.k: r.recno for r in latest_record(df, ["k"], "day", ["recno"]).collect()}
    assert latest == {"A": 1, "B": 4}
    preferred = {r.k: r.recno for r in preferred_record(df, ["k"], "flag", ["recno"]).collect()}
    assert preferred == {"A": 1, "B": 5}


def test_one_pass_trimming_equals_separate_passes(spark):
    from wardline.operators.ranking import trim_outliers, trim_outliers_and_tail, trim_upper_tail
    rows = [(i % 3 if i % 7 else None, float(i), float(100 - i) if i % 5 else None, float(i))
            for i in range(60)]
    df = spark.createDataFrame(rows, "s int, vs_a double, lab_b double, dur_c double")
    one = trim_outliers_and_tail(df, ["vs_", "lab_"], "s", ["dur_"])
    two = trim_upper_tail(trim_outliers(df, ["vs_", "lab_"], "s"), ["dur_"])
    assert one.columns == two.columns
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0
    assert one.filter("vs_a is null").count() > 0 and one.filter("dur_c is null").count() > 0
