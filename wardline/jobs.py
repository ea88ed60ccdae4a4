"""Runnable jobs: each takes a session and a folder of tables and returns a DataFrame.

The folder holds one ``<table>.parquet`` per domain table and lookup. Jobs
that publish a table write it below the shared checkpoint folder
(``spark.checkpoint.dir``) under ``wardline/tables/<source digest>/<name>``
as a new version each time, and return that version; the digest keeps
outputs of different source folders apart.

Jobs on study tables also take ``run``, the parameters of the run: pull date,
minimum counts and the records to read.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.cleaning import implausible_resp_expr, null_negative
from wardline.operators.derive import (age_band_columns, bmi_calc, calendar_columns,
                                       composite_flag, nutrition_expr)
from wardline.operators.ranking import quantile_bounds, trim_long, trim_upper_tail
from wardline.operators.reshape import null_counts, pivot_features
from wardline.plans import changes as ch_plan
from wardline.plans import courses as cs_plan
from wardline.plans import encounters as ho_plan
from wardline.plans import hazard as hz_plan
from wardline.plans import matching as mt_plan
from wardline.plans import measurements as ms_plan
from wardline.plans import microbiology as mb_plan
from wardline.plans import patient as pt_plan
from wardline.plans import quality as q_plan
from wardline.plans import reports as rp_plan
from wardline.plans import responses as rs_plan
from wardline.plans import sharing as sh_plan
from wardline.plans import symptoms as sa_plan
from wardline.plans import treatments as in_plan
from wardline.plans.features import patient_features as all_features
from wardline.plans.kept_features import refresh_features
from wardline.plans.odds import comorbidity_death_odds as comorbidity_odds
from wardline.plans.study import DEFAULT_RUN, RunParameters, Study
from wardline.session import materialise, work_path
from wardline.sources.schemas import CLINICAL_DOMAINS, DOMAINS
from wardline.sources.merge import merge_latest
from wardline.sources.tables import stage_domain_tables as _stage, table_path, write_stage
from wardline.streaming import ingest as st


def publish(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as a new version of the published table ``name`` of source ``root`` and return it."""
    return write_stage(df, f"{_run_dir(spark, 'tables', root)}/{name}")


# ---- staging and blocks ---------------------------------------------------------------

def stage_domain_tables(spark: SparkSession, root: str) -> DataFrame:
    """Stage the nine domain tables as Parquet; one row per table with row counts."""
    return _stage(spark, root, _run_dir(spark, "staged", root))


def country_lookup(spark, root, run=DEFAULT_RUN):
    """Display name, income group and region per ISO alpha-3 code, aggregates left out."""
    return Study(spark, root, run).country_lookup


def demographics_block(spark, root, run=DEFAULT_RUN):
    """One row per subject recorded once: admission date, age in years, sex, ethnicity slug, country."""
    return Study(spark, root, run).demographics_block


def virus_detection(spark, root, run=DEFAULT_RUN):
    """Best CRONAVIR / SARSCOV2 detection result per subject (positive over negative)."""
    return mb_plan.virus_detection(Study(spark, root, run).table("microbiology"))


def virus_identification(spark, root, run=DEFAULT_RUN):
    """Whether an identified organism was SARS-CoV-2 or a coronavirus, per subject."""
    return mb_plan.virus_identification(Study(spark, root, run).table("microbiology"))


def microbiology_block(spark, root, run=DEFAULT_RUN):
    """Detection and identification results plus an overall result; published as a table."""
    return publish(spark, root, "microbiology_block", Study(spark, root, run).microbiology_block)


def pregnancy_flags(spark, root, run=DEFAULT_RUN):
    """Pregnancy indicator records decoded to booleans, one row per record."""
    return Study(spark, root, run).pregnancy_flags


def pregnancy_collapsed_flags(spark, root, run=DEFAULT_RUN):
    """One pregnancy flag per subject, any yes answer winning."""
    return ms_plan.pregnancy_flags(Study(spark, root, run).table("pregnancy"), collapse=True)


def icu_admission_any_yes(spark, root, run=DEFAULT_RUN):
    """ICU block in which any yes answer marks an ICU subject, with the days of the latest such answer."""
    return ho_plan.icu_admission_block(Study(spark, root, run).table("encounters"), any_yes=True)


def symptom_terms_by_category(spark, root, run=DEFAULT_RUN):
    """Harmonised answers per subject, term and category, so that history cannot displace an admission symptom."""
    return sa_plan.harmonized_clinical_terms(Study(spark, root, run).table("symptom_history"), by_category=True)


def vital_signs_latest(spark, root, run=DEFAULT_RUN):
    """Long latest admission vital signs; the wide vs_* block is published."""
    s = Study(spark, root, run)
    publish(spark, root, "vital_signs_block", s.vital_signs_block)
    return s.vital_signs_latest


def laboratory_block(spark, root, run=DEFAULT_RUN):
    """First numeric admission value of ten laboratory tests per subject, rescaled and range-checked."""
    return Study(spark, root, run).laboratory_block


def outcome_block(spark, root, run=DEFAULT_RUN):
    """Harmonised outcome (death, discharge, transferred, ongoing care, unknown) per subject recorded once."""
    return Study(spark, root, run).outcome_block


def icu_admission_block(spark, root, run=DEFAULT_RUN):
    """Latest ICU answer per subject with its stay days; published as a table."""
    return publish(spark, root, "icu_admission_block", Study(spark, root, run).icu_admission_block)


def harmonized_clinical_terms(spark, root, run=DEFAULT_RUN):
    """Symptom and comorbidity answers with canonical slugged terms, one row per subject and term."""
    return Study(spark, root, run).clinical_terms


def followup_hospitalised_flags(spark, root, run=DEFAULT_RUN):
    """Subjects whose follow-up encounter records a hospitalisation with the disease."""
    return Study(spark, root, run).followup_flags


def followup_cohort_counts(spark, root, run=DEFAULT_RUN):
    """Harmonised symptom rows of the follow-up cohort against all other rows."""
    return sa_plan.followup_cohort_counts(Study(spark, root, run).clinical_terms)


def comorbidity_flags(spark, root, run=DEFAULT_RUN):
    """Long comorbidity answers; the wide comorbid_* block is published."""
    s = Study(spark, root, run)
    publish(spark, root, "comorbidity_matrix", s.comorbidity_matrix)
    return s.comorbidity_flags


def comorbidity_matrix(spark, root, run=DEFAULT_RUN):
    """Wide comorbid_* block: one boolean column per common medical-history term."""
    return Study(spark, root, run).comorbidity_matrix


def symptom_flags(spark, root, run=DEFAULT_RUN):
    """Long admission-symptom answers; the wide symptoms_* block is published."""
    s = Study(spark, root, run)
    flags = s.symptom_flags
    matrix = pivot_features(flags, "usubjid", "variable", "value",
                            [f"symptoms_{t}" for t in s.symptoms])
    publish(spark, root, "symptom_matrix", matrix)
    return flags


def symptom_onset_day(spark, root, run=DEFAULT_RUN):
    """Onset study day from each subject's first positive admission symptom record."""
    return sa_plan.symptom_onset_day(Study(spark, root, run).clinical_terms)


def clinical_diagnosis_flag(spark, root, run=DEFAULT_RUN):
    """Whether the disease was clinically diagnosed, per subject."""
    return sa_plan.clinical_diagnosis_flag(Study(spark, root, run).clinical_terms)


def symptomatic_status(spark, root, run=DEFAULT_RUN):
    """Whether any admission symptom was present (asymptomatic answer inverted), per subject."""
    return sa_plan.symptomatic_status(Study(spark, root, run).clinical_terms)


def symptom_block(spark, root, run=DEFAULT_RUN):
    """Onset day, clinical diagnosis, symptomatic status and the symptoms_* matrix per subject."""
    return Study(spark, root, run).symptom_block


def harmonized_treatments(spark, root, run=DEFAULT_RUN):
    """In-hospital treatment answers with canonical slugged treatment names, every kept record."""
    return Study(spark, root, run).treatments


def harmonized_treatments_whole_words(spark, root, run=DEFAULT_RUN):
    """Harmonised treatments in which the short patterns ACE and ARV only match whole words."""
    return in_plan.harmonized_treatments(Study(spark, root, run).table("interventions"), word_boundaries=("ACE", "ARV"))


def day1_oxygen_flag(spark, root, run=DEFAULT_RUN):
    """Whether oxygen or ventilatory support was given at admission or on day 1, per subject."""
    return in_plan.day1_oxygen_flag(Study(spark, root, run).treatments)


def treatment_flags(spark, root, run=DEFAULT_RUN):
    """Long treatment answers; the wide treat_* block is published."""
    s = Study(spark, root, run)
    publish(spark, root, "treatment_matrix",
            in_plan.treatment_matrix(s.treatments, common=s.common_treatments))
    return s.treatment_flags


def treatment_matrix(spark, root, run=DEFAULT_RUN):
    """Wide treat_* block: one boolean column per common treatment."""
    s = Study(spark, root, run)
    return in_plan.treatment_matrix(s.treatments, common=s.common_treatments)


def any_oxygen_flag(spark, root, run=DEFAULT_RUN):
    """Whether oxygen or ventilatory support was given during the stay, per subject."""
    return in_plan.any_oxygen_flag(Study(spark, root, run).treatments)


def ventilation_duration(spark, root, run=DEFAULT_RUN):
    """First readable invasive and non-invasive ventilation duration per subject."""
    return Study(spark, root, run).ventilation_duration


def treatment_block(spark, root, run=DEFAULT_RUN):
    """treat_* matrix, any and day-1 oxygen, and ventilation durations per subject."""
    return Study(spark, root, run).treatment_block


def icu_oxygen_flag(spark, root, run=DEFAULT_RUN):
    """Oxygen or ventilatory support from the ICU start day on, per ICU subject."""
    s = Study(spark, root, run)
    return in_plan.icu_oxygen_flag(s.treatments, s.icu_admission_block)


def icu_treatment_flags(spark, root, run=DEFAULT_RUN):
    """Long ICU treatment answers; the wide icu_treat_* block is published."""
    s = Study(spark, root, run)
    publish(spark, root, "icu_treatment_block", s.icu_treatment_block)
    return in_plan.icu_treatment_flags(s.treatments, s.icu_admission_block,
                                       common=s.common_icu_treatments)


def icu_treatment_window(spark, root, run=DEFAULT_RUN):
    """ICU treatment answers within the ICU stay, beside those from its start on without an end."""
    s = Study(spark, root, run)
    return in_plan.icu_treatment_window(s.treatments, s.icu_admission_block, s.common_icu_treatments)


def icu_treatment_block(spark, root, run=DEFAULT_RUN):
    """Wide icu_treat_* block per ICU subject, including ICU oxygen therapy."""
    return Study(spark, root, run).icu_treatment_block


def patient_table(spark, root, run=DEFAULT_RUN):
    """Demographics left-joined to all feature blocks; published as a table."""
    return publish(spark, root, "patient_table", Study(spark, root, run).patient_rows)


def preprocess_patient_table(spark, root, run=DEFAULT_RUN):
    """Patient table with derived analysis variables and trimmed outliers; published."""
    return publish(spark, root, "preprocessed_patient_table", Study(spark, root, run).preprocessed)


def analysis_table(spark, root, run=DEFAULT_RUN):
    """Preprocessed table without mostly-empty feature columns; published."""
    return publish(spark, root, "analysis_table", Study(spark, root, run).analysis_table)


# ---- derived variables ---------------------------------------------------------------

def upper_respiratory_composite(spark, root, run=DEFAULT_RUN):
    """Upper-respiratory composite flag per subject from four symptom answers."""
    s = Study(spark, root, run)
    names = [n for n in pt_plan.UPPER_RESPIRATORY_INPUTS
             if n.removeprefix("symptoms_") in s.symptoms]
    flags = sa_plan.symptom_flags(s.clinical_terms_fup, common=[n.removeprefix("symptoms_")
                                                                 for n in names])
    wide = pivot_features(flags, "usubjid", "variable", "value", names)
    rows = s.demographics_block.select("usubjid").join(wide, "usubjid", "left")
    inputs = [F.col(n) if n in names else F.lit(None).cast("boolean")
              for n in pt_plan.UPPER_RESPIRATORY_INPUTS]
    return rows.select("usubjid",
                       composite_flag(inputs).alias("symptrcd_upper_respiratory_tract_symptoms"))


def admission_age_bands(spark, root, run=DEFAULT_RUN):
    """Capped age with five- and ten-year bands and the ten-year band bounds."""
    return Study(spark, root, run).spine.select("usubjid", "age", *age_band_columns("age").keys())


def admission_calendar_fields(spark, root, run=DEFAULT_RUN):
    """Admission date with calendar year, month and month-year label."""
    sp = Study(spark, root, run).spine
    return sp.select("usubjid", "admit_date", *[v.alias(k) for k, v in
                                               calendar_columns("admit_date").items()])


def admission_epi_weeks(spark, root, run=DEFAULT_RUN):
    """Epidemiological week and year label of each admission date."""
    return Study(spark, root, run).spine.select("usubjid", "year_admit", "epiweek_admit",
                                           "year_epiweek_admit")


def _bmi_inputs(s: Study) -> DataFrame:
    names = ["vs_weight", "vs_height", "vs_bmi"]
    long = s.vital_signs_latest.filter(F.col("variable").isin(names))
    return pivot_features(long, "usubjid", "variable", "value", names)


def body_mass_index(spark, root, run=DEFAULT_RUN):
    """Calculated BMI from admission weight and height, combined with reported BMI."""
    wide = _bmi_inputs(Study(spark, root, run))
    calc = bmi_calc("vs_weight", "vs_height")
    return wide.select("usubjid", "vs_weight", "vs_height", "vs_bmi", calc.alias("vs_bmi_calc"),
                       F.coalesce(F.col("vs_bmi"), calc).alias("bmi_comb"))


def nutrition_status(spark, root, run=DEFAULT_RUN):
    """Under or normal nutrition from combined BMI and age."""
    s = Study(spark, root, run)
    bmi = body_mass_index(spark, root, run).select("usubjid", "bmi_comb")
    rows = s.spine.select("usubjid", "age").join(bmi, "usubjid", "left")
    return rows.select("usubjid", "age", "bmi_comb",
                       nutrition_expr("bmi_comb", "age").alias("und_nutr"))


def embargo_flags(spark, root, run=DEFAULT_RUN):
    """Whether admission falls within the embargo period before the data pull."""
    return Study(spark, root, run).embargo_flags


def implausible_resp_nulling(spark, root, run=DEFAULT_RUN):
    """Admission respiratory rate with implausible values nulled."""
    s = Study(spark, root, run)
    resp = s.vital_signs_latest.filter(F.col("variable") == "vs_resp").select(
        "usubjid", F.col("value").alias("vs_resp"))
    rows = resp.join(s.spine.select("usubjid", "age"), "usubjid", "left")
    return rows.select("usubjid", "age", implausible_resp_expr("vs_resp", "age").alias("vs_resp"))


def null_negative_durations(spark, root, run=DEFAULT_RUN):
    """Ventilation durations with negative values nulled."""
    return null_negative(Study(spark, root, run).ventilation_duration, ["dur_"])


def _outlier_bounds(s: Study, approx_accuracy: int | None = None) -> DataFrame:
    return quantile_bounds(s.measurement_values, ["age_outlier", "variable"], "value",
                           (0.025, 0.975), ["lo", "hi"], approx_accuracy)


def vital_outlier_bounds(spark, root, run=DEFAULT_RUN):
    """Exact 2.5% and 97.5% quantiles per age stratum and vital or laboratory variable."""
    return _outlier_bounds(Study(spark, root, run))


def approx_vital_outlier_bounds(spark, root, run=DEFAULT_RUN):
    """Sketch-based 2.5% and 97.5% quantiles per stratum and variable, for very large data."""
    return _outlier_bounds(Study(spark, root, run), approx_accuracy=20_000)


def trim_vital_outliers(spark, root, run=DEFAULT_RUN):
    """Vital and laboratory values blanked outside their stratum's quantile range."""
    s = Study(spark, root, run)
    bounds = _outlier_bounds(s)
    trimmed = trim_long(s.measurement_values, bounds, ["age_outlier", "variable"], "value")
    return trimmed.select("usubjid", "variable", "value")


def duration_upper_tail(spark, root, run=DEFAULT_RUN):
    """Ventilation durations blanked above the overall 97.5% quantile."""
    s = Study(spark, root, run)
    rows = s.ventilation_duration.join(s.demographics_block.select("usubjid"), "usubjid", "left_semi")
    return trim_upper_tail(rows, ["dur_imv", "dur_niv"]).select("usubjid", "dur_imv", "dur_niv")


def lab_missingness_profile(spark, root, run=DEFAULT_RUN):
    """Missing share of each laboratory column over the demographic spine."""
    s = Study(spark, root, run)
    rows = s.demographics_block.select("usubjid").join(s.laboratory_block, "usubjid", "left")
    return null_counts(rows, list(ms_plan.LAB_COLUMNS))


def sparse_feature_columns(spark, root, run=DEFAULT_RUN):
    """Null counts of feature columns on the patient table and which are dropped."""
    return pt_plan.sparse_columns(Study(spark, root, run).patient_table, icu_flag="ever_icu")


def lab_values_long(spark, root, run=DEFAULT_RUN):
    """Laboratory block unpivoted to one row per subject and test, nulls kept."""
    return ms_plan.lab_values_long(Study(spark, root, run).laboratory_block)


# ---- dictionaries and frequencies ------------------------------------------------------

def outcome_frequencies(spark, root, run=DEFAULT_RUN):
    """Subjects per harmonised outcome, missing outcome included."""
    return Study(spark, root, run).outcome_block.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))


def symptom_term_dictionary(spark, root, run=DEFAULT_RUN):
    """Distinct raw symptom terms with counts, canonical term and slug."""
    return sa_plan.symptom_term_dictionary(Study(spark, root, run).table("symptom_history"))


def treatment_term_dictionary(spark, root, run=DEFAULT_RUN):
    """Distinct raw treatment terms with counts, canonical term and slug."""
    return in_plan.treatment_term_dictionary(Study(spark, root, run).table("interventions"))


def outcome_term_dictionary(spark, root, run=DEFAULT_RUN):
    """Distinct disposition terms with counts and their outcome."""
    return ho_plan.outcome_term_dictionary(Study(spark, root, run).table("dispositions"))


def common_symptom_terms(spark, root, run=DEFAULT_RUN):
    """Answers per admission symptom term and whether it reaches the minimum."""
    return sa_plan.common_symptom_terms(Study(spark, root, run).clinical_terms_fup, run.symptom_minimum)


# ---- reports --------------------------------------------------------------------------

def weekly_admissions_by_country(spark, root, run=DEFAULT_RUN):
    """Admitted subjects per epidemiological week and country."""
    return rp_plan.weekly_admissions_by_country(Study(spark, root, run).spine)


def outcome_by_age_band_sex(spark, root, run=DEFAULT_RUN):
    """Subjects per ten-year age band, sex and outcome."""
    s = Study(spark, root, run)
    return rp_plan.outcome_by_age_band_sex(s.spine, s.outcome_block)


def case_fatality_by_epi_week(spark, root, run=DEFAULT_RUN):
    """Deaths among closed (death or discharge) cases per admission week."""
    s = Study(spark, root, run)
    return rp_plan.case_fatality_by_epi_week(s.spine, s.outcome_block)


def icu_rate_by_income_group(spark, root, run=DEFAULT_RUN):
    """Share of subjects who entered intensive care per income group."""
    s = Study(spark, root, run)
    return rp_plan.icu_rate_by_income_group(s.spine, s.icu_admission_block)


def symptom_prevalence_by_age_band(spark, root, run=DEFAULT_RUN):
    """Prevalence of each common admission symptom per age band."""
    s = Study(spark, root, run)
    flags = s.symptom_flags
    return rp_plan.symptom_prevalence_by_age_band(flags, s.spine)


def comorbidity_prevalence_by_outcome(spark, root, run=DEFAULT_RUN):
    """Prevalence of each common comorbidity per outcome."""
    s = Study(spark, root, run)
    flags = s.comorbidity_flags
    return rp_plan.comorbidity_prevalence_by_outcome(flags, s.outcome_block)


def treatment_use_by_icu_status(spark, root, run=DEFAULT_RUN):
    """Use of each common treatment among ICU and non-ICU subjects."""
    s = Study(spark, root, run)
    flags = s.treatment_flags
    return rp_plan.treatment_use_by_icu_status(flags, s.icu_admission_block)


def lab_medians_by_outcome(spark, root, run=DEFAULT_RUN):
    """Quartiles of each admission laboratory value per outcome."""
    s = Study(spark, root, run)
    return rp_plan.lab_medians_by_outcome(ms_plan.lab_values_long(s.laboratory_block),
                                          s.outcome_block)


def onset_to_admission_days(spark, root, run=DEFAULT_RUN):
    """Subjects per symptom onset study day."""
    s = Study(spark, root, run)
    return rp_plan.onset_to_admission_days(sa_plan.symptom_onset_day(s.clinical_terms))


def icu_stay_length_summary(spark, root, run=DEFAULT_RUN):
    """ICU stay length (mean and median days) per outcome."""
    s = Study(spark, root, run)
    return rp_plan.icu_stay_length_summary(s.icu_admission_block, s.outcome_block)


def ventilation_duration_by_outcome(spark, root, run=DEFAULT_RUN):
    """Median ventilation durations per outcome."""
    s = Study(spark, root, run)
    return rp_plan.ventilation_duration_by_outcome(s.ventilation_duration, s.outcome_block)


def approx_lab_quantiles_by_study(spark, root, run=DEFAULT_RUN):
    """Sketch-based 5th, 50th and 95th laboratory percentiles per study."""
    s = Study(spark, root, run)
    return rp_plan.approx_lab_quantiles_by_study(ms_plan.lab_values_long(s.laboratory_block))


def approx_distinct_subjects_per_term(spark, root, run=DEFAULT_RUN):
    """Rows and approximate distinct subjects per treatment."""
    return rp_plan.approx_distinct_subjects_per_term(Study(spark, root, run).treatments)


def treatment_episodes(spark, root, run=DEFAULT_RUN):
    """Continuous treatment episodes per subject, joined from overlapping and adjoining records."""
    return cs_plan.treatment_episodes(Study(spark, root, run).treatments)


def daily_icu_census(spark, root, run=DEFAULT_RUN):
    """Patients in intensive care per country and calendar day."""
    s = Study(spark, root, run)
    return cs_plan.daily_icu_census(s.spine, s.icu_admission_block, run.pull_date)


def outcome_cumulative_incidence(spark, root, run=DEFAULT_RUN):
    """Probability of death and of discharge by hospital day and age band, as competing events."""
    s = Study(spark, root, run)
    return cs_plan.outcome_cumulative_incidence(s.spine, s.outcome_block)


def standardised_mortality_by_country(spark, root, run=DEFAULT_RUN):
    """Deaths per country against those expected from the age and sex of its patients."""
    s = Study(spark, root, run)
    return rp_plan.standardised_mortality_by_country(s.spine, s.outcome_block)


def symptom_cooccurrence(spark, root, run=DEFAULT_RUN):
    """How strongly each pair of common admission symptoms occurs together."""
    s = Study(spark, root, run)
    names = [f"symptoms_{t}" for t in s.symptoms]
    return rp_plan.symptom_cooccurrence(pivot_features(s.symptom_flags, "usubjid", "variable", "value", names))


def comorbidity_death_odds(spark, root, run=DEFAULT_RUN):
    """Odds ratio of death for each common comorbidity, adjusted for age and sex."""
    s = Study(spark, root, run)
    return comorbidity_odds(s.comorbidity_flags, [f"comorbid_{t}" for t in s.comorbidities], s.spine, s.outcome_block)


def labs_around_treatment_start(spark, root, run=DEFAULT_RUN):
    """Last laboratory value up to, and first value after, the start of each treatment episode."""
    s = Study(spark, root, run)
    episodes = materialise(cs_plan.treatment_episodes(s.treatments), "treatment_episodes")
    return rs_plan.labs_around_treatment_start(episodes, s.table("lab_results"))


def respiratory_support_pathways(spark, root, run=DEFAULT_RUN):
    """Order in which patients move between kinds of respiratory support, with their outcomes."""
    s = Study(spark, root, run)
    return cs_plan.respiratory_support_pathways(cs_plan.treatment_episodes(s.treatments), s.outcome_block)


def matched_icu_controls(spark, root, run=DEFAULT_RUN):
    """One comparable patient without intensive care for each intensive-care patient."""
    s = Study(spark, root, run)
    return mt_plan.matched_icu_controls(s.spine, s.icu_admission_block)


def death_hazard_model(spark, root, run=DEFAULT_RUN):
    """Hazard ratios of death in hospital for age, male sex and the number of comorbidities."""
    s = Study(spark, root, run)
    history = sa_plan.history_rows(s.clinical_terms).where(F.col("saterm").isNotNull() & F.col("saoccur"))
    return hz_plan.death_hazard_model(s.spine, s.outcome_block, history)


def dashboard_filter_counts(spark, root, run=DEFAULT_RUN):
    """Patients, deaths and discharges for every setting of the six dashboard filters."""
    s = Study(spark, root, run)
    return sh_plan.dashboard_filter_counts(s.spine, s.icu_admission_block, s.symptomatic_status, s.outcome_block)


def shareable_patient_extract(spark, root, run=DEFAULT_RUN):
    """Patients without identifiers, each described like at least four others."""
    s = Study(spark, root, run)
    return sh_plan.shareable_patient_extract(s.spine, s.embargo_flags, s.icu_admission_block, s.outcome_block)


def patient_features(spark, root, run=DEFAULT_RUN):
    """Every non-null feature of every patient in long form."""
    return all_features(Study(spark, root, run))


# ---- comparing data pulls ---------------------------------------------------------------

EARLIER_PULL = "2021-01-10"


def _pulls(spark: SparkSession, root: str, run: RunParameters, earlier: str) -> list[Study]:
    return [Study(spark, root, replace(run, pull_date=date, exported_before=date)) for date in (earlier, run.pull_date)]


def feature_column_drift(spark, root, run=DEFAULT_RUN, earlier=EARLIER_PULL):
    """Feature columns that the patient table gains, keeps or loses between an earlier pull and this run's."""
    return ch_plan.feature_column_drift(*_pulls(spark, root, run, earlier))


def snapshot_changes(spark, root, run=DEFAULT_RUN, earlier=EARLIER_PULL):
    """Patients added, removed or changed between an earlier pull and this run's."""
    return ch_plan.snapshot_changes(*_pulls(spark, root, run, earlier))


PULL_DATES = ("2021-01-10", "2022-01-10", "2023-01-10")


def refresh_patient_features(spark, root, run=DEFAULT_RUN, pulls=PULL_DATES):
    """Keep one feature table over successive data pulls, writing only patients whose features differ."""
    target = work_path(spark, "tables", f"patient_features-{uuid.uuid4().hex}")
    for date in pulls:
        study = Study(spark, root, replace(run, pull_date=date, exported_before=date))
        table = refresh_features(all_features(study), target, date)
    return table


# ---- data quality ---------------------------------------------------------------------

def _clinical_tables(s: Study, names=CLINICAL_DOMAINS) -> dict[str, DataFrame]:
    return {n: s.table(n) for n in names}


def late_arrivals_by_domain(spark, root, run=DEFAULT_RUN):
    """Per table, records exported more than 90 days after admission."""
    s = Study(spark, root, run)
    return q_plan.late_arrivals_by_domain(s.spine.select("usubjid", "admit_date"),
                                          _clinical_tables(s))


def study_enrolment_counts(spark, root, run=DEFAULT_RUN):
    """Rows, subjects and repeatedly recorded subjects per study."""
    return q_plan.study_enrolment_counts(Study(spark, root, run).table("demographics"))


def completeness_by_study(spark, root, run=DEFAULT_RUN):
    """Per study and table, share of spine subjects with any record."""
    s = Study(spark, root, run)
    return q_plan.completeness_by_study(s.demographics_block, _clinical_tables(s))


def subjects_missing_domains(spark, root, run=DEFAULT_RUN):
    """Spine subjects with no record at all in a core clinical table."""
    s = Study(spark, root, run)
    core = ("vital_signs", "lab_results", "symptom_history", "interventions")
    return q_plan.subjects_missing_domains(s.demographics_block, _clinical_tables(s, core))


def orphan_domain_records(spark, root, run=DEFAULT_RUN):
    """Per table, records whose subject has no demographics row."""
    s = Study(spark, root, run)
    return q_plan.orphan_domain_records(s.table("demographics"), _clinical_tables(s))


def duplicate_record_report(spark, root, run=DEFAULT_RUN):
    """Per table, exact repeats and subjects recorded more than once."""
    s = Study(spark, root, run)
    return q_plan.duplicate_record_report({n: s.table(n) for n in DOMAINS})


def quarantine_unparseable_results(spark, root, run=DEFAULT_RUN):
    """Unparseable measurement texts, published as a side table for review."""
    s = Study(spark, root, run)
    q = ms_plan.quarantine_unparseable_results(s.table("vital_signs"), s.table("lab_results"))
    return publish(spark, root, "quarantined_results", q)


# ---- streams and merges ----------------------------------------------------------------

def _run_dir(spark: SparkSession, kind: str, root: str) -> str:
    """A per-source folder below the shared folder, stable across re-runs."""
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, kind, digest)


def _stream_paths(spark: SparkSession, name: str, root: str) -> st.StreamPaths:
    # The layout version keeps state and sinks of differently shaped outputs apart.
    base = _run_dir(spark, f"streams/{name}/{st.LAYOUT_VERSION}", root)
    return st.StreamPaths(checkpoint=f"{base}/checkpoint", output=f"{base}/output")


# Files of one micro-batch, so that a first run over a long history stays within memory.
FILES_PER_BATCH = 200


def _table_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    folder, glob = st.source_location(spark, table_path(root, table))
    return st.read_stream(spark, folder, table, file_glob=glob, max_files_per_trigger=FILES_PER_BATCH)


def stream_stage_symptom_records(spark, root):
    """Stream symptom records into a staged table and a quarantine table."""
    paths = _stream_paths(spark, "symptom_records", root)
    st.stage_symptom_records(_table_stream(spark, root, "symptom_history"), paths)
    return st.staged_symptom_records(spark, paths)


def stream_icu_status(spark, root):
    """Stream encounter records into per-subject ICU status (upserts)."""
    paths = _stream_paths(spark, "icu_status", root)
    st.maintain_icu_status(_table_stream(spark, root, "encounters"), paths)
    return st.icu_status(spark, paths)


def stream_weekly_admissions(spark, root):
    """Stream demographics records into running subjects per admission week."""
    paths = _stream_paths(spark, "weekly_admissions", root)
    st.count_weekly_admissions(_table_stream(spark, root, "demographics"), paths)
    return st.weekly_admissions(spark, paths)


def overdue_outcome_alerts(spark, root, run=DEFAULT_RUN):
    """Stream admissions and outcomes into alerts for patients without an outcome 30 days after admission."""
    paths = _stream_paths(spark, "overdue_outcomes", root)
    st.follow_outcomes(_table_stream(spark, root, "demographics"), _table_stream(spark, root, "dispositions"), paths)
    return st.overdue_outcomes(spark, paths, run.pull_date)


DISPOSITION_COLUMNS = ["usubjid", "recno", "dsterm", "dsdecod", "dsmodify", "dscdstdy", "dsdy",
                       "dsstdy", "extracted_at"]


def upsert_dispositions(spark, root, run=DEFAULT_RUN):
    """Merge the exported dispositions into a current table, the newest export per subject winning."""
    ds = Study(spark, root, run).table("dispositions").select(*DISPOSITION_COLUMNS)
    target = f"{_run_dir(spark, 'tables', root)}/dispositions_current"
    return merge_latest(spark, target, ds, ["usubjid"], ["extracted_at", "recno"])


# ---- reference SQL (DuckDB) for the jobs above ------------------------------------------

def _reference_sql() -> dict[str, str]:
    from wardline.plans.demographics import DEMOGRAPHICS_BLOCK_SQL, SPINE_SQL, _BAND10_SQL, _WEEK_SQL
    from wardline.plans.encounters import ICU_ADMISSION_BLOCK_SQL, OUTCOME_BLOCK_SQL
    from wardline.plans.measurements import LABORATORY_BLOCK_SQL, VITAL_SIGNS_LATEST_SQL
    from wardline.plans.symptoms import _clinical_terms_sql
    from wardline.plans.treatments import _treatments_sql
    labs = ("alt", "aptt", "ast", "bili", "crp", "lym", "neut", "pt", "urean", "wbc")
    lab_long = "\nUNION ALL\n".join(
        f"SELECT usubjid, 'lab_{c}' AS variable, lab_{c} AS value FROM lb" for c in labs)
    spine_age = f"SELECT usubjid, capped_age AS age FROM ({SPINE_SQL})"
    values = f"""
vs AS ({VITAL_SIGNS_LATEST_SQL}), lb AS ({LABORATORY_BLOCK_SQL}),
sp AS ({spine_age}),
mv AS (
  SELECT v.usubjid, v.variable, v.value,
         CASE WHEN sp.age > 10 THEN 1 WHEN sp.age <= 10 THEN 0 END AS age_outlier
  FROM (SELECT * FROM vs UNION ALL SELECT * FROM ({lab_long}) WHERE value IS NOT NULL) v
  JOIN sp USING (usubjid)),
bounds AS (
  SELECT age_outlier, variable, count(*) AS n_values, quantile_cont(value, 0.025) AS lo,
         quantile_cont(value, 0.975) AS hi
  FROM mv GROUP BY age_outlier, variable)"""
    bmi = """
bmi AS (
  SELECT usubjid, w AS vs_weight, h AS vs_height, b AS vs_bmi,
         CASE WHEN h <> 0 THEN w / ((h / 100) * (h / 100)) END AS vs_bmi_calc,
         coalesce(b, CASE WHEN h <> 0 THEN w / ((h / 100) * (h / 100)) END) AS bmi_comb
  FROM (SELECT usubjid, max(value) FILTER (WHERE variable = 'vs_weight') AS w,
               max(value) FILTER (WHERE variable = 'vs_height') AS h,
               max(value) FILTER (WHERE variable = 'vs_bmi') AS b
        FROM vs WHERE variable IN ('vs_weight', 'vs_height', 'vs_bmi') GROUP BY usubjid))"""
    return {
        "body_mass_index": f"WITH vs AS ({VITAL_SIGNS_LATEST_SQL}),{bmi}\nSELECT * FROM bmi",
        "nutrition_status": f"""WITH vs AS ({VITAL_SIGNS_LATEST_SQL}),{bmi},
sp AS ({spine_age})
SELECT sp.usubjid, sp.age, bmi.bmi_comb,
       CASE WHEN (bmi_comb < 18.5 AND age < 65) OR (bmi_comb < 20.5 AND age > 64)
                 THEN 'under nutrition'
            WHEN (bmi_comb > 18.4 AND age < 65) OR (bmi_comb > 20.4 AND age > 65)
                 THEN 'normal nutrition' END AS und_nutr
FROM sp LEFT JOIN bmi USING (usubjid)""",
        "implausible_resp_nulling": f"""WITH vs AS ({VITAL_SIGNS_LATEST_SQL}), sp AS ({spine_age})
SELECT vs.usubjid, sp.age,
       CASE WHEN vs.value <= 3 OR (vs.value <= 5 AND sp.age < 10) THEN NULL ELSE vs.value END
           AS vs_resp
FROM vs LEFT JOIN sp USING (usubjid) WHERE vs.variable = 'vs_resp'""",
        "vital_outlier_bounds": f"WITH {values}\nSELECT * FROM bounds",
        "trim_vital_outliers": f"""WITH {values}
SELECT mv.usubjid, mv.variable,
       CASE WHEN mv.value < b.lo OR mv.value > b.hi THEN NULL ELSE mv.value END AS value
FROM mv JOIN bounds b
  ON b.variable = mv.variable AND b.age_outlier IS NOT DISTINCT FROM mv.age_outlier""",
        "duration_upper_tail": f"""WITH {_treatments_sql()},
d AS (SELECT * FROM durations WHERE usubjid IN (SELECT usubjid FROM ({DEMOGRAPHICS_BLOCK_SQL}))),
q AS (SELECT quantile_cont(dur_imv, 0.975) AS hi_imv, quantile_cont(dur_niv, 0.975) AS hi_niv
      FROM d)
SELECT d.usubjid, CASE WHEN d.dur_imv > q.hi_imv THEN NULL ELSE d.dur_imv END AS dur_imv,
       CASE WHEN d.dur_niv > q.hi_niv THEN NULL ELSE d.dur_niv END AS dur_niv
FROM d, q""",
        "upper_respiratory_composite": f"""WITH {_clinical_terms_sql()},
sp AS (SELECT usubjid FROM ({DEMOGRAPHICS_BLOCK_SQL})),
u AS (SELECT usubjid, bool_or(value) AS any_yes, count(value) AS n FROM sym_flags
      WHERE variable IN ('symptoms_upper_respiratory_tract_symptoms', 'symptoms_sore_throat',
                         'symptoms_runny_nose', 'symptoms_ear_pain')
      GROUP BY usubjid)
SELECT sp.usubjid, CASE WHEN u.n > 0 THEN u.any_yes END AS symptrcd_upper_respiratory_tract_symptoms
FROM sp LEFT JOIN u USING (usubjid)""",
        "symptom_prevalence_by_age_band": f"""WITH {_clinical_terms_sql()},
s AS ({SPINE_SQL})
SELECT f.variable, {_BAND10_SQL} AS slider_agegp10, count(*) AS n_answered,
       count(*) FILTER (WHERE f.value) AS n_yes, count(*) FILTER (WHERE f.value) / count(*) AS prevalence
FROM sym_flags f JOIN s USING (usubjid) GROUP BY 1, 2""",
        "comorbidity_prevalence_by_outcome": f"""WITH {_clinical_terms_sql()},
o AS ({OUTCOME_BLOCK_SQL})
SELECT f.variable, o.outcome, count(*) AS n_answered, count(*) FILTER (WHERE f.value) AS n_yes,
       count(*) FILTER (WHERE f.value) / count(*) AS prevalence
FROM comorb_flags f LEFT JOIN o USING (usubjid) GROUP BY 1, 2""",
        "stream_stage_symptom_records": """
SELECT DISTINCT recno, usubjid, sacat, saterm, saoccur = 'Y' AS occurred,
       timezone('UTC', extracted_at) AS extracted_at
FROM symptom_history WHERE saoccur IN ('Y', 'N')""",
        "stream_icu_status": ICU_ADMISSION_BLOCK_SQL,
        "stream_weekly_admissions": f"""
WITH d AS (
  SELECT usubjid,
         CASE WHEN regexp_matches(substr(rfstdtc, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
              THEN TRY_CAST(substr(rfstdtc, 1, 10) AS DATE) END AS admit_date
  FROM demographics)
SELECT {_WEEK_SQL} AS year_epiweek, count(DISTINCT usubjid) AS n_subjects
FROM d WHERE admit_date IS NOT NULL GROUP BY 1""",
        "upsert_dispositions": """
SELECT usubjid, recno, dsterm, dsdecod, dsmodify, dscdstdy, dsdy, dsstdy,
       timezone('UTC', extracted_at) AS extracted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY usubjid ORDER BY extracted_at DESC, recno DESC) AS rn
  FROM dispositions) WHERE rn = 1""",
        "stage_domain_tables": "\nUNION ALL\n".join(
            f"SELECT '{t}' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM {t}"
            for t in DOMAINS),
    }


_SQL = _reference_sql()

# Reference SQL (DuckDB): calculated and combined BMI per subject.
BODY_MASS_INDEX_SQL = _SQL["body_mass_index"]
# Reference SQL (DuckDB): nutrition class per spine subject.
NUTRITION_STATUS_SQL = _SQL["nutrition_status"]
# Reference SQL (DuckDB): respiratory rate with implausible values nulled.
IMPLAUSIBLE_RESP_NULLING_SQL = _SQL["implausible_resp_nulling"]
# Reference SQL (DuckDB): quantile bounds per age stratum and variable.
VITAL_OUTLIER_BOUNDS_SQL = _SQL["vital_outlier_bounds"]
# Reference SQL (DuckDB): values blanked outside their stratum's bounds.
TRIM_VITAL_OUTLIERS_SQL = _SQL["trim_vital_outliers"]
# Reference SQL (DuckDB): durations blanked above the overall 97.5% quantile.
DURATION_UPPER_TAIL_SQL = _SQL["duration_upper_tail"]
# Reference SQL (DuckDB): upper-respiratory composite per spine subject.
UPPER_RESPIRATORY_COMPOSITE_SQL = _SQL["upper_respiratory_composite"]
# Reference SQL (DuckDB): symptom prevalence per age band.
SYMPTOM_PREVALENCE_BY_AGE_BAND_SQL = _SQL["symptom_prevalence_by_age_band"]
# Reference SQL (DuckDB): comorbidity prevalence per outcome.
COMORBIDITY_PREVALENCE_BY_OUTCOME_SQL = _SQL["comorbidity_prevalence_by_outcome"]
# Reference SQL (DuckDB): decodable symptom records, once per record number.
STREAM_STAGE_SYMPTOM_RECORDS_SQL = _SQL["stream_stage_symptom_records"]
# Reference SQL (DuckDB): final ICU status per subject.
STREAM_ICU_STATUS_SQL = _SQL["stream_icu_status"]
# Reference SQL (DuckDB): distinct subjects per admission week.
STREAM_WEEKLY_ADMISSIONS_SQL = _SQL["stream_weekly_admissions"]
# Reference SQL (DuckDB): newest export per subject.
UPSERT_DISPOSITIONS_SQL = _SQL["upsert_dispositions"]
# Reference SQL (DuckDB): rows read and written per staged table.
STAGE_DOMAIN_TABLES_SQL = _SQL["stage_domain_tables"]
