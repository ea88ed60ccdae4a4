"""Derived variables, trimming and column pruning (values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wardline.operators.cleaning import implausible_resp_expr
from wardline.operators.derive import age_band_columns, embargo_expr, nutrition_expr
from wardline.operators.ranking import quantile_bounds, trim_long
from wardline.operators.reshape import null_counts, sparse_flag
from wardline.plans import patient as pt_plan


def test_age_bands(spark):
    df = spark.createDataFrame([(9.99,), (10.0,), (119.0,), (120.0,), (None,), (0.0,), (100.0,)],
                               "age double")
    got = df.select(*[v.alias(k) for k, v in age_band_columns("age").items()]).collect()
    assert [tuple(r) for r in got] == [
        ("[5,10)", "0-9", 0, 9), ("[10,15)", "10-19", 10, 19), ("[100,120)", "90+", 90, 119),
        (None, None, None, None), (None, None, None, None), ("[0,5)", "0-9", 0, 9),
        ("[100,120)", "90+", 90, 119)]


def test_nutrition_status(spark):
    df = spark.createDataFrame([(19.0, 64.0), (19.0, 64.5), (22.0, 65.0), (22.0, 66.0),
                                (None, 30.0), (17.0, None)], "b double, a double")
    got = [r[0] for r in df.select(nutrition_expr("b", "a")).collect()]
    assert got == ["normal nutrition", "under nutrition", None, "normal nutrition", None, None]


def test_embargo(spark):
    df = spark.createDataFrame([(dt.date(2022, 12, 27),), (dt.date(2022, 12, 28),), (None,)],
                               "d date")
    got = [r[0] for r in df.select(embargo_expr("d", "2023-01-10", 14)).collect()]
    assert got == [False, True, None]


def test_implausible_resp(spark):
    df = spark.createDataFrame([(3.0, 40.0), (5.0, 9.0), (5.0, 10.0), (5.0, None), (2.0, None)],
                               "r double, a double")
    got = [r[0] for r in df.select(implausible_resp_expr("r", "a")).collect()]
    assert got == [None, None, 5.0, 5.0, None]


def test_quantile_trim_keeps_rows(spark):
    rows = [("s", "v", float(i)) for i in range(1, 11)]
    long = spark.createDataFrame(rows, "usubjid string, variable string, value double")
    long = long.withColumn("stratum", F.lit(None).cast("int"))
    b = quantile_bounds(long, ["stratum", "variable"], "value", (0.025, 0.975), ["lo", "hi"])
    r = b.first()
    assert abs(r["lo"] - 1.225) < 1e-9 and abs(r["hi"] - 9.775) < 1e-9 and r["n_values"] == 10
    out = trim_long(long, b, ["stratum", "variable"], "value")
    vals = sorted((x["value"] for x in out.collect()), key=lambda v: (v is None, v))
    assert out.count() == 10 and vals[-2:] == [None, None] and vals[:8] == [float(i) for i in range(2, 10)]


def test_sparse_threshold_after_rounding(spark):
    rows = [(None if i < 894 else True, None if i < 896 else True, None) for i in range(1000)]
    df = spark.createDataFrame(rows, "treat_a boolean, treat_b boolean, icu_treat_c boolean")
    df = df.withColumn("slider_icu_ever", F.lit(False))
    got = {r["variable"]: r for r in pt_plan.sparse_columns(df).collect()}
    assert got["treat_a"]["dropped"] is False and got["treat_b"]["dropped"] is True
    assert got["icu_treat_c"]["n_rows"] == 0 and got["icu_treat_c"]["dropped"] is False
    assert pt_plan.analysis_table(df).columns == ["treat_a", "icu_treat_c", "slider_icu_ever"]


def test_null_counts_single_pass(spark):
    df = spark.createDataFrame([(1, None), (None, None), (3, 4)], "a int, b int")
    got = {r["variable"]: (r["n_rows"], r["n_null"]) for r in null_counts(df, ["a", "b"]).collect()}
    assert got == {"a": (3, 1), "b": (3, 2)}
    r = df.agg(sparse_flag(F.lit(179), F.lit(200)).alias("x")).first()
    assert r["x"] is True


def test_late_arrival_boundary_is_exact(spark):
    from helpers import frame
    from wardline.plans.quality import late_arrivals_by_domain
    admissions = spark.createDataFrame([("A", dt.date(2020, 1, 1)), ("B", None)],
                                       "usubjid string, admit_date date")
    limit = dt.datetime(2020, 3, 31)  # 2020-01-01 plus 90 days, midnight UTC
    mb = frame(spark, "microbiology", [
        {"usubjid": "A", "mbtestcd": "X", "extracted_at": limit},
        {"usubjid": "A", "mbtestcd": "X", "extracted_at": limit + dt.timedelta(microseconds=1)},
        {"usubjid": "A", "mbtestcd": "X", "extracted_at": limit - dt.timedelta(microseconds=1)},
        {"usubjid": "A", "mbtestcd": "X", "extracted_at": limit + dt.timedelta(days=3)},
        {"usubjid": "B", "mbtestcd": "X", "extracted_at": limit + dt.timedelta(days=3)},
    ])
    rp = frame(spark, "pregnancy", [])
    got = {r.table_name: (r.rows_checked, r.late_rows)
           for r in late_arrivals_by_domain(admissions, {"microbiology": mb, "pregnancy": rp}).collect()}
    assert got == {"microbiology": (4, 2), "pregnancy": (0, 0)}
