"""Hand-traced cases for symptom, comorbidity and treatment harmonisation.

All subjects, terms and answers are made up for the tests.
"""

from __future__ import annotations

from helpers import by_key, frame
from pyspark.sql import functions as F

from wardline.plans import encounters as ho_plan
from wardline.plans import symptoms as sa_plan
from wardline.plans import treatments as in_plan

MH = "MEDICAL HISTORY"
ADM = "SIGNS AND SYMPTOMS AT HOSPITAL ADMISSION"


def sa_rows(rows):
    out = []
    for r in rows:
        base = {"studyid": r.get("usubjid", "XX")[:7], "samodify": "", "sapresp": "Y",
                "saoccur": "Y", "satpt": ""}
        base.update(r)
        out.append(base)
    return out


def test_term_rules_and_slugs(spark):
    terms = ["Heart failure", "CA", "SHIVERING", "SMOKER - FORMER", "SMOKING - FORMER",
             "DYSLIPIDEMIA/HYPERLIPIDEMIA", "LOSS OF SMELL (ANOSMIA)", "HYPOTHYROIDISM"]
    sa = frame(spark, "symptom_history", sa_rows(
        [{"usubjid": f"S{i}", "saterm": t, "sacat": MH} for i, t in enumerate(terms)]))
    got = {r["usubjid"]: r["saterm"] for r in sa_plan.harmonized_clinical_terms(sa).collect()}
    assert [got[f"S{i}"] for i in range(len(terms))] == [
        "chronic_cardiac_disease", "malignant_neoplasm", "aids_hiv", "smoking_former", "smoking",
        "chronic_metabolic_disorder", "lost_altered_sense_of_smell",
        "chronic_endocrine_disorder_non_diabites"]


def test_coded_term_blank_and_null(spark):
    sa = frame(spark, "symptom_history", sa_rows([
        {"usubjid": "A", "saterm": "COUGH", "sacat": ADM, "samodify": ""},
        {"usubjid": "B", "saterm": "COUGH", "sacat": ADM, "samodify": None},
        {"usubjid": "C", "saterm": "cough", "sacat": ADM, "samodify": "FEVER"},
        {"usubjid": "D", "saterm": "COUGH", "sacat": ADM, "saoccur": "U"},
        {"usubjid": "E", "saterm": "COUGH", "sacat": "COMPLICATIONS"},
    ]))
    got = {r["usubjid"]: r["saterm"] for r in sa_plan.harmonized_clinical_terms(sa).collect()}
    assert got == {"A": "cough", "B": None, "C": "history_of_fever"}


def test_yes_answer_preferred_then_file_order(spark):
    sa = frame(spark, "symptom_history", sa_rows([
        {"usubjid": "A", "saterm": "COUGH", "sacat": ADM, "saoccur": "N", "sastdy": 1},
        {"usubjid": "A", "saterm": "COUGH", "sacat": MH, "saoccur": "Y", "sastdy": 2},
        {"usubjid": "A", "saterm": "COUGH", "sacat": ADM, "saoccur": "Y", "sastdy": 3},
        {"usubjid": "B", "saterm": "FEVER", "sacat": ADM, "saoccur": "N", "sastdy": 4},
        {"usubjid": "B", "saterm": "FEVER", "sacat": ADM, "saoccur": "N", "sastdy": 5},
    ]))
    got = by_key(sa_plan.harmonized_clinical_terms(sa).collect())
    assert got["A"]["sacat"] == MH and got["A"]["sastdy"] == 2 and got["A"]["saoccur"] is True
    assert got["B"]["sastdy"] == 4


def test_common_terms_need_minimum_answers(spark):
    rows = [{"usubjid": f"S{i:03d}", "saterm": "ASTHMA", "sacat": MH, "saoccur": "N"}
            for i in range(100)]
    rows += [{"usubjid": f"S{i:03d}", "saterm": "GOUT", "sacat": MH} for i in range(99)]
    terms = sa_plan.harmonized_clinical_terms(frame(spark, "symptom_history", sa_rows(rows)))
    assert sa_plan.common_comorbidities(terms) == ["asthma"]
    matrix = sa_plan.comorbidity_matrix(terms)
    assert matrix.columns == ["usubjid", "comorbid_asthma"]
    assert {r[1] for r in matrix.collect()} == {False}
    assert matrix.count() == 100


def test_onset_diagnosis_and_symptomatic(spark):
    cd = "CLINICALLY-DIAGNOSED COVID-19"
    sa = frame(spark, "symptom_history", sa_rows([
        {"usubjid": "A", "saterm": "COUGH", "sacat": ADM, "sastdy": -1},
        {"usubjid": "A", "saterm": "FEVER", "sacat": ADM, "sastdy": -5},
        {"usubjid": "B", "saterm": "ASYMPTOMATIC", "sacat": ADM},
        {"usubjid": "C", "saterm": "ASYMPTOMATIC", "sacat": ADM},
        {"usubjid": "C", "saterm": "COUGH", "sacat": ADM},
        {"usubjid": "D", "saterm": cd, "sacat": "", "sapresp": None, "saoccur": "N"},
        {"usubjid": "E", "saterm": cd, "sacat": cd, "sapresp": "", "saoccur": "N"},
    ]))
    terms = sa_plan.harmonized_clinical_terms(sa)
    onset = by_key(sa_plan.symptom_onset_day(terms).collect())
    assert onset["A"]["date_onset"] == -1
    sym = by_key(sa_plan.symptomatic_status(terms).collect())
    assert sym["B"]["symptomatic"] is False and sym["C"]["symptomatic"] is True
    diag = by_key(sa_plan.clinical_diagnosis_flag(terms).collect())
    assert diag == {"D": diag["D"], "E": diag["E"]}
    assert diag["D"]["clin_diag_covid_19"] is True and diag["E"]["clin_diag_covid_19"] is False


def test_symptom_block_equals_its_parts(spark, medium):
    from wardline.plans.study import Study
    s = Study(spark, medium)
    block = s.symptom_block
    parts = [sa_plan.symptom_onset_day(s.clinical_terms),
             sa_plan.clinical_diagnosis_flag(s.clinical_terms),
             sa_plan.symptomatic_status(s.clinical_terms)]
    flags = sa_plan.symptom_flags(s.clinical_terms_fup, common=s.symptoms)
    merged = parts[0].join(parts[1], "usubjid", "full").join(parts[2], "usubjid", "full")
    wide = flags.groupBy("usubjid").pivot("variable", [f"symptoms_{t}" for t in s.symptoms]).agg(
        F.first("value"))
    expected = merged.join(wide, "usubjid", "full").select(*block.columns)
    assert block.exceptAll(expected).count() == 0 and expected.exceptAll(block).count() == 0


IN_BASE = {"inpresp": "Y", "inoccur": "Y", "inevintx": "DURING HOSPITAL STAY", "inmodify": "",
           "incat": "", "studyid": "XX"}


def in_rows(rows):
    return [{**IN_BASE, **r} for r in rows]


def test_treatment_rules(spark):
    names = ["Dialysis", "PARACETAMOL", "CPAP", "FACE MASK", "NOREPINEPHRINE", "CARVEDILOL",
             "HIGH-FLOW NASAL OXYGEN"]
    rows = in_rows([{"usubjid": f"S{i}", "intrt": t} for i, t in enumerate(names)])
    rows += in_rows([{"usubjid": "T1", "intrt": "x", "inevintx": ""},
                     {"usubjid": "T2", "intrt": "x", "inevintx": None},
                     {"usubjid": "T3", "intrt": "x", "incat": None},
                     {"usubjid": "T4", "intrt": "x", "incat": "MEDICAL HISTORY"},
                     {"usubjid": "T5", "intrt": "x", "incat": "NSAIDS"},
                     {"usubjid": "T6", "intrt": "x", "inpresp": "N"},
                     {"usubjid": "T7", "intrt": "aspirin", "inmodify": None}])
    got = {r["usubjid"]: r["treatment"]
           for r in in_plan.harmonized_treatments(frame(spark, "interventions", rows)).collect()}
    assert [got[f"S{i}"] for i in range(len(names))] == [
        "agents_acting_on_the_renin_angiotensin_system",
        "agents_acting_on_the_renin_angiotensin_system", "non_invasive_ventilation",
        "mask_oxygen_therapy", "inotropes_vasopressors", "antiviral_agents",
        "high_flow_nasal_canula_oxygen_therapy"]
    assert {"T1", "T3", "T5", "T7"} <= set(got) and not {"T2", "T4", "T6"} & set(got)
    assert got["T5"] == "non_steroidal_anti_inflammatory" and got["T7"] == "aspirin"


def test_oxygen_flags_and_durations(spark):
    rows = in_rows([
        {"usubjid": "A", "intrt": "HIGH-FLOW NASAL OXYGEN"},
        {"usubjid": "B", "intrt": "INVASIVE VENTILATION", "inoccur": "N", "indur": "P5D", "indy": 1},
        {"usubjid": "B", "intrt": "CPAP", "indur": "PT12H"},
        {"usubjid": "B", "intrt": "CPAP", "indur": "P1DT12H"},
        {"usubjid": "C", "intrt": "CPAP", "indur": "unknown"},
        {"usubjid": "C", "intrt": "CPAP", "indur": "-3", "inevintx": "AT HOSPITAL ADMISSION"},
    ])
    treat = in_plan.harmonized_treatments(frame(spark, "interventions", rows))
    assert "A" not in by_key(in_plan.any_oxygen_flag(treat).collect())
    dur = by_key(in_plan.ventilation_duration(treat).collect())
    assert dur["B"]["dur_imv"] == 5.0 and dur["B"]["dur_niv"] == 12.0 and dur["C"]["dur_niv"] == 3.0
    d1 = by_key(in_plan.day1_oxygen_flag(treat).collect())
    assert d1["B"]["d1_oxygen_therapy"] is False and d1["C"]["d1_oxygen_therapy"] is True


def test_icu_treatments_from_start_day_without_upper_bound(spark):
    icu_code = "INTENSIVE CARE UNIT"
    ho = frame(spark, "encounters", [
        {"usubjid": "A", "hoterm": "ICU", "hodecod": icu_code, "hooccur": "Y", "hody": 3,
         "hostdy": 3, "hoendy": 6}])
    icu = ho_plan.icu_admission_block(ho)
    rows = in_rows([{"usubjid": "A", "intrt": "DEXAMETHASONE", "indy": d, "inoccur": o}
                    for d, o in [(2, "Y"), (3, "N"), (9, "Y")]])
    rows += in_rows([{"usubjid": f"Z{i}", "intrt": "DEXAMETHASONE", "indy": 1} for i in range(10)])
    rows += in_rows([{"usubjid": "A", "intrt": "FACE MASK", "indy": 2}])
    treat = in_plan.harmonized_treatments(frame(spark, "interventions", rows))
    flags = {(r[0], r[1]): r[2] for r in in_plan.icu_treatment_flags(treat, icu).collect()}
    assert flags == {("A", "icu_treat_corticosteroids"): True}
    rows2 = in_rows([{"usubjid": "A", "intrt": "DEXAMETHASONE", "indy": d, "inoccur": o}
                     for d, o in [(2, "Y"), (3, "N")]])
    rows2 += in_rows([{"usubjid": f"Z{i}", "intrt": "DEXAMETHASONE", "indy": 1} for i in range(10)])
    treat2 = in_plan.harmonized_treatments(frame(spark, "interventions", rows2))
    flags2 = {(r[0], r[1]): r[2] for r in in_plan.icu_treatment_flags(treat2, icu).collect()}
    assert flags2 == {("A", "icu_treat_corticosteroids"): False}


def test_correction_options(spark):
    from wardline.functions.dates import epi_week_label
    from wardline.plans import measurements as ms_plan
    sa = frame(spark, "symptom_history", sa_rows([
        {"usubjid": "A", "saterm": "SHIVERING", "sacat": ADM},
        {"usubjid": "B", "saterm": "COUGH", "sacat": MH, "saoccur": "Y"},
        {"usubjid": "B", "saterm": "COUGH", "sacat": ADM, "saoccur": "N"},
        {"usubjid": "C", "saterm": "FEVER", "sacat": ADM, "samodify": None},
    ]))
    strict = {(r.usubjid, r.sacat): r.saterm for r in
              sa_plan.harmonized_clinical_terms(sa, by_category=True, null_wins=False,
                                                word_boundaries=True).collect()}
    assert strict[("A", ADM)] == "shivering" and strict[("C", ADM)] == "history_of_fever"
    assert strict[("B", MH)] == "cough" and strict[("B", ADM)] == "cough"
    rows = in_rows([{"usubjid": "S1", "intrt": "Dialysis"}, {"usubjid": "S2", "intrt": "CARVEDILOL"}])
    treat = {r.usubjid: r.treatment for r in in_plan.harmonized_treatments(
        frame(spark, "interventions", rows), word_boundaries=True).collect()}
    assert treat == {"S1": "renal_replacement_therapies", "S2": "carvedilol"}
    icu_code = "INTENSIVE CARE UNIT"
    ho = frame(spark, "encounters", [
        {"usubjid": "A", "hoterm": "ICU", "hodecod": icu_code, "hooccur": "Y", "hody": 2},
        {"usubjid": "A", "hoterm": "ICU", "hodecod": icu_code, "hooccur": "N", "hody": 5}])
    assert ho_plan.icu_admission_block(ho, any_yes=True).first().ever_icu is True
    rp = frame(spark, "pregnancy", [{"usubjid": "A", "rptestcd": "PREGIND", "rpstresc": "N"},
                                    {"usubjid": "A", "rptestcd": "PREGIND", "rpstresc": "Y"}])
    assert [tuple(r) for r in ms_plan.pregnancy_flags(rp, collapse=True).collect()] == [("A", True)]
    df = spark.createDataFrame([("2021-01-01",), ("2019-12-29",)], "d string")
    got = [r[0] for r in df.select(epi_week_label(F.col("d").cast("date"), true_year=True)).collect()]
    assert got == ["2020-53", "2020-1"]


def test_icu_window_bounded_by_end_day(spark):
    icu_code = "INTENSIVE CARE UNIT"
    ho = frame(spark, "encounters", [
        {"usubjid": "A", "hoterm": "ICU", "hodecod": icu_code, "hooccur": "Y", "hody": 3,
         "hostdy": 3, "hoendy": 6}])
    icu = ho_plan.icu_admission_block(ho)
    rows = in_rows([{"usubjid": "A", "intrt": "DEXAMETHASONE", "indy": d, "inoccur": o}
                    for d, o in [(3, "N"), (9, "Y")]])
    rows += in_rows([{"usubjid": f"Z{i}", "intrt": "DEXAMETHASONE", "indy": 1} for i in range(10)])
    treat = in_plan.harmonized_treatments(frame(spark, "interventions", rows))
    open_ = {(r[0], r[1]): r[2] for r in in_plan.icu_treatment_flags(treat, icu).collect()}
    closed = {(r[0], r[1]): r[2] for r in in_plan.icu_treatment_flags(treat, icu, bounded=True).collect()}
    assert open_ == {("A", "icu_treat_corticosteroids"): True}
    assert closed == {("A", "icu_treat_corticosteroids"): False}
    both = in_plan.icu_treatment_window(treat, icu, ["corticosteroids"])
    assert [tuple(r) for r in both.collect()] == [("A", "icu_treat_corticosteroids", False, True)]
    endless = in_plan.icu_treatment_window(treat, icu.withColumn("hoendy", F.lit(None).cast("int")), ["corticosteroids"])
    assert [tuple(r) for r in endless.collect()] == [("A", "icu_treat_corticosteroids", None, True)]


def test_short_patterns_match_whole_words(spark):
    expected = {"DIALYSIS": "renal_replacement_therapies", "PARACETAMOL": "paracetamol", "CARVEDILOL": "carvedilol",
                "ACE-INHIBITOR": "agents_acting_on_the_renin_angiotensin_system", "ARV THERAPY": "antiviral_agents",
                "AMOXICILLIN": "antibiotic_agents"}
    rows = frame(spark, "interventions", in_rows([{"usubjid": "A", "intrt": t, "indy": 1} for t in expected]))
    found = in_plan.harmonized_treatments(rows, word_boundaries=("ACE", "ARV"))
    assert {r["intrt_original"]: r["treatment"] for r in found.collect()} == expected
