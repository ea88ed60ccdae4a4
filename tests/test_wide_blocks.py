"""Hand-traced values of the wide treatment blocks and of preprocessing (patients made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import by_key

from wardline.plans import patient, treatments

TREATMENT_SCHEMA = ("recno long, usubjid string, treatment string, inoccur boolean, inevintx string, indur string, "
                    "indy int")


@pytest.fixture(scope="module")
def treat(spark):
    stay = "DURING HOSPITAL STAY"
    return spark.createDataFrame([
        (1, "a", "antiviral_agents", False, stay, None, 1),
        (2, "a", "antiviral_agents", True, stay, None, 5),
        (3, "a", "invasive_ventilation", True, stay, "P3D", 4),
        (4, "a", "invasive_ventilation", True, stay, "P9D", 5),
        (5, "b", "antiviral_agents", False, stay, None, 2),
        (6, "b", "invasive_ventilation", False, "AT HOSPITAL ADMISSION", None, None),
        (7, "c", "rare", True, stay, None, 1),
        (8, "d", "antibiotic_agents", True, stay, None, 3),
    ], TREATMENT_SCHEMA)


COMMON = ["antibiotic_agents", "antiviral_agents"]


def test_treatment_matrix(treat):
    got = {tuple(r) for r in treatments.treatment_matrix(treat, common=COMMON).collect()}
    assert got == {("a", None, True), ("b", None, False), ("d", True, None)}


def test_treatment_block(treat):
    got = by_key(treatments.treatment_block(treat, common=COMMON).collect())
    assert set(got) == {"a", "b", "d"}
    assert tuple(got["a"])[1:6] == (None, True, True, None, 3.0)
    assert tuple(got["b"])[1:6] == (None, False, False, False, None)
    assert tuple(got["d"])[1:6] == (True, None, None, None, None)


def test_icu_treatment_block(spark, treat):
    icu = spark.createDataFrame([("a", True, 5, 9), ("b", False, 1, 2), ("d", True, 4, 8)],
                                "usubjid string, ever_icu boolean, hostdy int, hoendy int")
    got = [r.asDict() for r in treatments.icu_treatment_block(treat, icu, common=COMMON).collect()]
    assert got == [{"usubjid": "a", "icu_treat_antiviral_agents": True, "icu_treat_oxygen_therapy": True}]


def test_preprocessing_order(spark):
    """40 adults; the heaviest is trimmed before BMI, and a breathing rate of 2 is removed before the quantiles."""
    rows = [(f"p{i}", 40.0, "2021-05-03", 60.0 + i, 170.0, float(12 + i), i == 3) for i in range(40)]
    rows += [("slow", 40.0, "2021-05-03", 70.0, 170.0, 2.0, None), ("p3", 40.0, "2021-05-03", 63.0, 170.0, 15.0, False)]
    table = spark.createDataFrame(rows, "usubjid string, age double, date_admit string, vs_weight double, "
                                        "vs_height double, vs_resp double, comorbid_pregnancy boolean")
    table = table.selectExpr("*", "false AS ever_icu", "'X' AS country", "'Male' AS sex", "true AS symptomatic")
    done = patient.preprocess_patient_table(table, "2023-01-10").collect()
    got = by_key(done)
    assert got["p39"]["vs_weight"] is None and got["p39"]["bmi_comb"] is None
    assert got["p20"]["bmi_comb"] == pytest.approx(80 / 1.7 ** 2)
    assert got["slow"]["vs_resp"] is None
    # The lowest plausible rate lies below the 2.5% quantile only when the implausible one does not count.
    assert got["p0"]["vs_resp"] is None and got["p2"]["vs_resp"] == 14.0
    assert sorted(r["comorbid_pregnancy"] for r in done if r["usubjid"] == "p3") == [False, True]
    assert got["p1"]["admit_date"] == dt.date(2021, 5, 3) and got["p1"]["embargo_length"] is False
