"""Hand-traced cases for the per-domain blocks (subjects and values made up for the tests)."""

from __future__ import annotations

from helpers import by_key, frame

from wardline.plans import demographics as dm_plan
from wardline.plans import encounters as ho_plan
from wardline.plans import measurements as ms_plan
from wardline.plans import microbiology as mb_plan


def lookup(spark):
    iso = frame(spark, "iso_countries", [
        {"alpha_3": "AAA", "name": "Republic of A", "common_name": "A-land"},
        {"alpha_3": "LAO", "name": "Lao People's Democratic Republic", "common_name": None},
        {"alpha_3": "BBB", "name": "Kingdom of B", "common_name": None},
        {"alpha_3": "CCC", "name": "C", "common_name": ""},
    ])
    inc = frame(spark, "country_income", [
        {"iso3c": "AAA", "income": "High income", "region": "North"},
        {"iso3c": "BBB", "income": "Low income", "region": "Aggregates"},
        {"iso3c": "ZZZ", "income": "Low income", "region": "South"},
    ])
    return dm_plan.country_lookup(iso, inc)


def test_country_lookup(spark):
    got = by_key(lookup(spark).collect(), "alpha_3")
    assert set(got) == {"AAA", "LAO", "BBB", "CCC"}
    assert got["AAA"]["country"] == "A-land" and got["AAA"]["income"] == "High income"
    assert got["LAO"]["country"] == "Lao PDR"
    assert got["BBB"]["country"] == "Kingdom of B" and got["BBB"]["income"] is None
    assert got["CCC"]["country"] == ""


def test_demographics_block(spark):
    dm = frame(spark, "demographics", [
        {"usubjid": "S_1", "studyid": "S", "age": 18.0, "ageu": "MONTHS", "sex": "M",
         "ethnic": "Black, African (other)", "country": "AAA", "rfstdtc": "2020-03"},
        {"usubjid": "S_2", "studyid": "S", "age": 730.5, "ageu": "DAYS", "sex": "F",
         "ethnic": "N/A", "country": "ZZZ"},
        {"usubjid": "S_3", "studyid": "S", "age": 3.0, "ageu": "WEEKS", "sex": "m", "country": "aaa"},
        {"usubjid": "S_4", "studyid": "S", "age": -1.0, "ageu": "YEARS", "sex": "U", "country": ""},
        {"usubjid": "S_5", "studyid": "S", "age": 150.0, "ageu": "YEARS"},
        {"usubjid": "S_6", "studyid": "S", "age": 40.0, "ageu": "YEARS"},
        {"usubjid": "S_6", "studyid": "S", "age": 41.0, "ageu": "YEARS"},
        {"recno": 99, "usubjid": "S_7", "studyid": "S"},
        {"recno": 99, "usubjid": "S_7", "studyid": "S"},
    ])
    got = by_key(dm_plan.demographics_block(dm, lookup(spark)).collect())
    assert set(got) == {"S_1", "S_2", "S_3", "S_4", "S_5"}
    assert got["S_1"]["age"] == 1.5 and got["S_2"]["age"] == 2.0
    assert got["S_3"]["age"] is None and got["S_4"]["age"] is None
    assert got["S_5"]["age"] == 150.0
    assert got["S_1"]["ethnic"] == "black__african" and got["S_2"]["ethnic"] is None
    assert got["S_1"]["sex"] == "Male" and got["S_2"]["sex"] == "Female" and got["S_3"]["sex"] is None
    assert got["S_1"]["country"] == "A-land" and got["S_1"]["region"] == "North"
    assert got["S_2"]["country"] is None and got["S_3"]["country"] is None
    assert got["S_1"]["date_admit"] == "2020-03"


def test_virus_detection_and_block(spark):
    mb = frame(spark, "microbiology", [
        {"usubjid": "A", "mbtestcd": "SARSCOV2", "mbtstdtl": "DETECTION", "mbstresc": "NO"},
        {"usubjid": "A", "mbtestcd": "SARSCOV2", "mbtstdtl": "DETECTION", "mbstresc": "POSITIVE"},
        {"usubjid": "B", "mbtestcd": "SARSCOV2", "mbtstdtl": "DETECTION", "mbstresc": "NO"},
        {"usubjid": "C", "mbtestcd": "SARSCOV2", "mbtstdtl": "DETECTION", "mbstresc": "PENDING"},
        {"usubjid": "D", "mbtestcd": "CRONAVIR", "mbtstdtl": "DETECTION", "mbstresc": "positive"},
        {"usubjid": "E", "mbtestcd": "MCORGIDN", "mbtstdtl": "IDENTIFICATION",
         "mbstresc": "CORONAVIRIDAE"},
        {"usubjid": "F", "mbtestcd": "MCORGIDN", "mbtstdtl": "IDENTIFICATION",
         "mbstresc": "Severe acute respiratory syndrome coronavirus 2"},
        {"usubjid": "G", "mbtestcd": "RSV", "mbtstdtl": "DETECTION", "mbstresc": "POSITIVE"},
    ])
    det = by_key(mb_plan.virus_detection(mb).collect())
    assert set(det) == {"A", "B", "C", "D"}
    assert det["A"]["cov_det_sarscov2"] == "POSITIVE" and det["A"]["cov_det_cronavir"] is None
    assert det["B"]["cov_det_sarscov2"] == "NEGATIVE" and det["C"]["cov_det_sarscov2"] is None
    block = by_key(mb_plan.microbiology_block(mb).collect())
    assert set(block) == {"A", "B", "C", "D", "E"}
    assert block["A"]["cov_det_id"] == "POSITIVE" and block["B"]["cov_det_id"] == "NEGATIVE"
    assert block["C"]["cov_det_id"] is None and block["E"]["cov_id_cronavir"] == "POSITIVE"
    assert block["E"]["cov_det_id"] == "POSITIVE"


def test_pregnancy_rows_are_not_deduplicated(spark):
    rp = frame(spark, "pregnancy", [
        {"usubjid": "A", "rptestcd": "PREGIND", "rpstresc": "Y"},
        {"usubjid": "A", "rptestcd": "PREGIND", "rpstresc": "N"},
        {"usubjid": "B", "rptestcd": "PREGIND", "rpstresc": "u"},
        {"usubjid": "B", "rptestcd": "EGESTAGE", "rpstresc": "20"},
    ])
    got = sorted((r[0], r[1]) for r in ms_plan.pregnancy_flags(rp).collect())
    assert got == [("A", False), ("A", True), ("B", None)]


ADM = "SIGNS AND SYMPTOMS AT HOSPITAL ADMISSION"


def test_vital_signs_latest_valid_value(spark):
    vs = frame(spark, "vital_signs", [
        {"usubjid": "A", "vstestcd": "TEMP", "vscat": ADM, "vsstresn": "37", "vsdy": 1},
        {"usubjid": "A", "vstestcd": "TEMP", "vscat": ADM, "vsstresn": "38", "vsdy": 2},
        {"usubjid": "A", "vstestcd": "TEMP", "vscat": ADM, "vsstresn": "50", "vsdy": 3},
        {"usubjid": "A", "vstestcd": "OXYSAT", "vscat": ADM, "vsstresn": "92", "vso2src": "ROOM AIR",
         "vsdy": 1},
        {"usubjid": "A", "vstestcd": "OXYSAT", "vscat": ADM, "vsstresn": "97", "vso2src": "",
         "vsdy": 2},
        {"usubjid": "B", "vstestcd": "HR", "vscat": ADM, "vsstresn": "80", "vsdy": None},
        {"usubjid": "B", "vstestcd": "HR", "vscat": ADM, "vsstresn": "90", "vsdy": 1},
        {"usubjid": "B", "vstestcd": "OXYSAT", "vscat": ADM, "vsstresn": "95", "vso2src": None},
        {"usubjid": "C", "vstestcd": "HR", "vscat": "VITAL SIGNS DAILY ASSESSMENT", "vsstresn": "70"},
        {"usubjid": "C", "vstestcd": "RESP", "vscat": ADM, "vsstresn": "<1"},
    ])
    got = {(r[0], r[1]): r[2] for r in ms_plan.vital_signs_latest(vs).collect()}
    assert got == {("A", "vs_temp"): 38.0, ("A", "vs_oxysat_unknown"): 97.0,
                   ("A", "vs_oxysat"): 97.0, ("B", "vs_hr"): 90.0, ("B", "vs_oxysat_na"): 95.0}


LAB_ADM = "LABORATORY RESULTS ON ADMISSION"


def test_laboratory_first_value_rescale_and_limits(spark):
    lb = frame(spark, "lab_results", [
        {"usubjid": "XXXXXXX_1", "lbtestcd": "WBC", "lbcat": LAB_ADM, "lborres": "8500"},
        {"usubjid": "XXXXXXX_2", "lbtestcd": "WBC", "lbcat": LAB_ADM, "lborres": "100"},
        {"usubjid": "XXXXXXX_3", "lbtestcd": "WBC", "lbcat": LAB_ADM, "lborres": "150000"},
        {"usubjid": "XXXXXXX_4", "lbtestcd": "CRP", "lbcat": LAB_ADM, "lborres": "<5"},
        {"usubjid": "XXXXXXX_4", "lbtestcd": "CRP", "lbcat": LAB_ADM, "lborres": "12"},
        {"usubjid": "XXXXXXX_5", "lbtestcd": "CRP", "lbcat": LAB_ADM, "lborres": "900"},
        {"usubjid": "XXXXXXX_5", "lbtestcd": "CRP", "lbcat": LAB_ADM, "lborres": "12"},
        {"usubjid": "CVCCPUK_1", "lbtestcd": "ALT", "lbcat": "OTHER", "lbdy": 1, "lborres": "30"},
        {"usubjid": "CORE_001", "lbtestcd": "ALT", "lbcat": "OTHER", "lbdy": 1, "lborres": "30"},
        {"usubjid": "XXXXXXX_6", "lbtestcd": "FERRITIN", "lbcat": LAB_ADM, "lborres": "30"},
    ])
    got = by_key(ms_plan.laboratory_block(lb).collect())
    assert set(got) == {"XXXXXXX_1", "XXXXXXX_2", "XXXXXXX_3", "XXXXXXX_4", "XXXXXXX_5",
                        "CVCCPUK_1"}
    assert got["XXXXXXX_1"]["lab_wbc"] == 8.5 and got["XXXXXXX_2"]["lab_wbc"] == 100.0
    assert got["XXXXXXX_3"]["lab_wbc"] is None
    assert got["XXXXXXX_4"]["lab_crp"] == 12.0 and got["XXXXXXX_5"]["lab_crp"] is None
    assert got["CVCCPUK_1"]["lab_alt"] == 30.0


def test_outcome_rules(spark):
    terms = ["Palliative", "Transferred to another unit", "Died", "", "Death during hospitalization",
             "Lost to follow-up", "ALIVE", "Discharged home", None, "Not recorded"]
    ds = frame(spark, "dispositions", [{"usubjid": f"S{i}", "dsterm": t} for i, t in enumerate(terms)]
               + [{"usubjid": "S0", "dsterm": "x", "recno": 50}])
    got = by_key(ho_plan.outcome_block(ds).collect())
    assert "S0" not in got
    assert [got[f"S{i}"]["outcome"] for i in range(1, len(terms))] == [
        "ongoing care", "death", None, "ongoing care", "lost to follow-up", "discharge",
        "discharge", None, "unknown outcome"]
    first = by_key(ho_plan.outcome_term_dictionary(
        frame(spark, "dispositions", [{"usubjid": "A", "dsterm": "Palliative"}])).collect(), "dsterm")
    assert first["Palliative"]["outcome"] == "transferred"


def test_icu_latest_answer(spark):
    icu = "INTENSIVE CARE UNIT"
    ho = frame(spark, "encounters", [
        {"usubjid": "A", "hoterm": "ICU", "hodecod": icu, "hooccur": "Y", "hody": 2, "hostdy": 2},
        {"usubjid": "A", "hoterm": "ICU", "hodecod": icu, "hooccur": "N", "hody": 5},
        {"usubjid": "B", "hoterm": "ICU", "hodecod": icu, "hooccur": "Y", "hody": None, "hostdy": 1},
        {"usubjid": "B", "hoterm": "ICU", "hodecod": icu, "hooccur": "N", "hody": None, "hostdy": 9},
        {"usubjid": "C", "hoterm": "ICU", "hodecod": icu, "hooccur": "U", "hody": 7},
        {"usubjid": "D", "hoterm": "HOSPITAL", "hodecod": "HOSPITAL", "hooccur": "Y", "hody": 1},
    ])
    got = by_key(ho_plan.icu_admission_block(ho).collect())
    assert set(got) == {"A", "B"}
    assert got["A"]["ever_icu"] is False and got["A"]["hody"] == 5
    assert got["B"]["ever_icu"] is True and got["B"]["hostdy"] == 1
