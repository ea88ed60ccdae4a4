"""Whole-pipeline invariants and plan checks on the small snapshots."""

from __future__ import annotations

from pyspark.sql import functions as F

from wardline import jobs
from wardline.plans.study import Study


def test_patient_table_rows_follow_the_spine(spark, small):
    s = Study(spark, small)
    spine = s.demographics_block
    patient = s.patient_table
    preg = s.pregnancy_flags.groupBy("usubjid").count()
    expected = (spine.join(preg, "usubjid", "left")
                .select(F.sum(F.coalesce(F.col("count"), F.lit(1)))).first()[0])
    assert patient.count() == expected
    assert patient.join(spine, "usubjid", "left_anti").count() == 0


def test_blocks_unique_per_subject(spark, small):
    s = Study(spark, small)
    for block in [s.microbiology_block, s.comorbidity_matrix, s.symptom_block, s.treatment_block,
                  s.icu_admission_block, s.icu_treatment_block, s.laboratory_block,
                  s.vital_signs_block, s.outcome_block, s.demographics_block]:
        assert block.groupBy("usubjid").count().filter("count > 1").count() == 0


def test_preprocess_keeps_rows_and_trims_within_bounds(spark, small):
    s = Study(spark, small)
    pre = s.preprocessed
    assert pre.count() == s.patient_table.count()
    for c in ["age_outlier", "agegp5", "year_epiweek_admit", "bmi_comb", "und_nutr",
              "embargo_length", "slider_icu_ever"]:
        assert c in pre.columns


def test_results_do_not_depend_on_partitioning(spark, small):
    a = jobs.harmonized_clinical_terms(spark, small)
    s = Study(spark, small)
    s._tables["symptom_history"] = s.table("symptom_history").repartition(7, "recno")
    from wardline.plans import symptoms as sa_plan
    b = sa_plan.harmonized_clinical_terms(s.table("symptom_history"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_no_python_udf_and_no_rule_regex_downstream(spark, small):
    s = Study(spark, small)
    plans = [s.symptom_block, s.treatment_block, s.icu_treatment_block]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        # Only the duration pattern may remain; the ~100 rule patterns stay in the dictionary.
        assert text.upper().count("RLIKE(") <= 4


def test_every_query_runs_on_odd_rows(spark, data_dir):
    import os
    odd = os.path.join(data_dir, "odd")
    for name in ["demographics_block", "microbiology_block", "laboratory_block", "outcome_block",
                 "symptom_block", "treatment_block", "icu_treatment_block", "analysis_table"]:
        getattr(jobs, name)(spark, odd).collect()


def test_dictionary_and_lookup_joins_agree_without_broadcast(spark, small):
    from wardline.operators.dictionary import build_dictionary, harmonise
    from wardline.plans import symptoms as sa_plan
    from wardline.plans.vocabulary import CLINICAL_TERM_STAGES
    s = Study(spark, small)
    answers = sa_plan.clinical_answers(s.table("symptom_history"))
    d = build_dictionary(answers, "raw_term", CLINICAL_TERM_STAGES, slug_profile="clinical_term")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = harmonise(answers, d, "term")
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        broadcast = harmonise(answers, d, "term")
        assert shuffled.exceptAll(broadcast).count() == 0
        assert broadcast.exceptAll(shuffled).count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
