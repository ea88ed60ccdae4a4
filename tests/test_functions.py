"""Scalar expressions: numbers in text, slugs, dates, rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wardline.functions.dates import admission_date, epi_week_label
from wardline.functions.rules import apply_stages, rules
from wardline.functions.text import (duration_number, is_unparseable, slug_ethnicity, slugify,
                                     to_number)
from wardline.operators.derive import composite_flag


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_plain_numbers(spark):
    got = one_col(spark, ["12", " 12.0", "-3.5", "+4", "<5", ">2000", "1,5", "", None, "NA",
                          "see comment", "5d", "NaN", "1.2.3", "12."], to_number)
    assert got == [12.0, 12.0, -3.5, 4.0, None, None, None, None, None, None, None, None, None,
                   None, None]


def test_unparseable_texts(spark):
    got = one_col(spark, ["<5", "12", "  ", "", None, "NA", " 3 "], is_unparseable)
    assert got == [True, False, False, False, False, True, False]


def test_durations_ignore_units(spark):
    got = one_col(spark, ["P5D", "PT12H", "P1DT12H", "-3", "unknown", "", None, "1.2.3"],
                  duration_number)
    assert got == [5.0, 12.0, 112.0, 3.0, None, None, None, None]


def test_ethnicity_slug(spark):
    got = one_col(spark, ["Black, African (other)", "N/A", "na", "", "Roma/Traveller",
                          "Mixed - White", "Métis"], slug_ethnicity)
    assert got == ["black__african", None, None, None, "roma_traveller", "mixed_white", "metis"]


def test_slug_profiles_keep_or_replace_hyphens(spark):
    clinical = one_col(spark, ["LOST/ALTERED SENSE OF SMELL", "SMOKING - FORMER", "COVID-19, A"],
                       lambda c: slugify(c, "clinical_term"))
    assert clinical == ["lost_altered_sense_of_smell", "smoking_former", "covid-19,_a"]
    treat = one_col(spark, ["NON-STEROIDAL ANTI-INFLAMMATORY (NSAIDS)", "INOTROPES / VASOPRESSORS"],
                    lambda c: slugify(c, "treatment"))
    assert treat == ["non_steroidal_anti_inflammatory", "inotropes_vasopressors"]


def test_admission_date_parsing(spark):
    got = one_col(spark, ["2020-03-05", "2020-03-05T10:00", "2020-03", "UNK", "", None,
                          "2020-02-30"], admission_date)
    assert got == [dt.date(2020, 3, 5), dt.date(2020, 3, 5), None, None, None, None, None]


def test_epi_week_labels(spark):
    days = ["2019-12-28", "2019-12-29", "2021-01-01", "2026-01-04", "2022-01-01", "2022-12-31",
            "1998-01-03", "2020-01-04", "2020-01-05"]
    got = one_col(spark, days, lambda c: epi_week_label(c.cast("date")))
    assert got == ["2019-52", "2020-1", "2021-53", "2026-1", "2022-52", "2022-52", "1998-53",
                   "2020-1", "2020-2"]


def _reference_epi_week(d: dt.date) -> int:
    """Brute-force Sunday-start week number within the year of the week's Wednesday."""
    sunday = d - dt.timedelta(days=(d.weekday() + 1) % 7)
    wednesday = sunday + dt.timedelta(days=3)
    first = dt.date(wednesday.year, 1, 1)
    while first.weekday() != 2:
        first += dt.timedelta(days=1)
    return (wednesday - first).days // 7 + 1


def test_epi_weeks_match_brute_force_over_many_years(spark):
    df = spark.sql("SELECT explode(sequence(DATE'1995-01-01', DATE'2031-12-31')) AS d")
    from wardline.functions.dates import epi_week
    got = {r["d"]: r["w"] for r in df.select("d", epi_week("d").alias("w")).collect()}
    bad = [d for d, w in got.items() if w != _reference_epi_week(d)]
    assert not bad


def test_composite_flag_is_not_a_plain_or(spark):
    rows = [(False, None, None, None), (None, None, None, None), (True, False, None, None)]
    df = spark.createDataFrame(rows, "a boolean, b boolean, c boolean, d boolean")
    got = [r[0] for r in df.select(composite_flag(["a", "b", "c", "d"])).collect()]
    assert got == [False, None, True]


def test_rule_stages_first_match_and_chaining(spark):
    stages = [rules("B", "~X", "=A") + rules("C", "=A"), rules("D", "=B")]
    df = spark.createDataFrame([("A",), ("XA",), ("Z",), (None,)], "t string")
    got = [r["out"] for r in apply_stages(df, "t", stages, "out").collect()]
    assert got == ["D", "D", "Z", None]
