"""Spark jobs against reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from wardline import jobs
from wardline.plans import (demographics, encounters, measurements, microbiology, quality,
                            reports, symptoms, treatments)
from wardline.streaming import ingest

CASES = {
    "country_lookup": demographics.COUNTRY_LOOKUP_SQL,
    "admission_epi_weeks": demographics.ADMISSION_EPI_WEEKS_SQL,
    "virus_detection": microbiology.VIRUS_DETECTION_SQL,
    "virus_identification": microbiology.VIRUS_IDENTIFICATION_SQL,
    "microbiology_block": microbiology.MICROBIOLOGY_BLOCK_SQL,
    "pregnancy_flags": measurements.PREGNANCY_FLAGS_SQL,
    "laboratory_block": measurements.LABORATORY_BLOCK_SQL,
    "vital_signs_latest": measurements.VITAL_SIGNS_LATEST_SQL,
    "quarantine_unparseable_results": measurements.QUARANTINE_UNPARSEABLE_RESULTS_SQL,
    "outcome_block": encounters.OUTCOME_BLOCK_SQL,
    "outcome_frequencies": encounters.OUTCOME_FREQUENCIES_SQL,
    "outcome_term_dictionary": encounters.OUTCOME_TERM_DICTIONARY_SQL,
    "icu_admission_block": encounters.ICU_ADMISSION_BLOCK_SQL,
    "followup_hospitalised_flags": encounters.FOLLOWUP_HOSPITALISED_FLAGS_SQL,
    "study_enrolment_counts": quality.STUDY_ENROLMENT_COUNTS_SQL,
    "orphan_domain_records": quality.ORPHAN_DOMAIN_RECORDS_SQL,
    "duplicate_record_report": quality.DUPLICATE_RECORD_REPORT_SQL,
    "symptom_term_dictionary": symptoms.SYMPTOM_TERM_DICTIONARY_SQL,
    "treatment_term_dictionary": treatments.TREATMENT_TERM_DICTIONARY_SQL,
    "demographics_block": demographics.DEMOGRAPHICS_BLOCK_SQL,
    "admission_age_bands": demographics.ADMISSION_AGE_BANDS_SQL,
    "admission_calendar_fields": demographics.ADMISSION_CALENDAR_FIELDS_SQL,
    "embargo_flags": demographics.EMBARGO_FLAGS_SQL,
    "weekly_admissions_by_country": demographics.WEEKLY_ADMISSIONS_BY_COUNTRY_SQL,
    "icu_rate_by_income_group": demographics.ICU_RATE_BY_INCOME_GROUP_SQL,
    "completeness_by_study": demographics.COMPLETENESS_BY_STUDY_SQL,
    "subjects_missing_domains": demographics.SUBJECTS_MISSING_DOMAINS_SQL,
    "late_arrivals_by_domain": demographics.LATE_ARRIVALS_BY_DOMAIN_SQL,
    "outcome_by_age_band_sex": reports.OUTCOME_BY_AGE_BAND_SEX_SQL,
    "case_fatality_by_epi_week": reports.CASE_FATALITY_BY_EPI_WEEK_SQL,
    "lab_missingness_profile": reports.LAB_MISSINGNESS_PROFILE_SQL,
    "lab_values_long": reports.LAB_VALUES_LONG_SQL,
    "lab_medians_by_outcome": reports.LAB_MEDIANS_BY_OUTCOME_SQL,
    "harmonized_clinical_terms": symptoms.HARMONIZED_CLINICAL_TERMS_SQL,
    "followup_cohort_counts": symptoms.FOLLOWUP_COHORT_COUNTS_SQL,
    "comorbidity_flags": symptoms.COMORBIDITY_FLAGS_SQL,
    "symptom_flags": symptoms.SYMPTOM_FLAGS_SQL,
    "common_symptom_terms": symptoms.COMMON_SYMPTOM_TERMS_SQL,
    "symptom_onset_day": symptoms.SYMPTOM_ONSET_DAY_SQL,
    "onset_to_admission_days": symptoms.ONSET_TO_ADMISSION_DAYS_SQL,
    "clinical_diagnosis_flag": symptoms.CLINICAL_DIAGNOSIS_FLAG_SQL,
    "symptomatic_status": symptoms.SYMPTOMATIC_STATUS_SQL,
    "harmonized_treatments": treatments.HARMONIZED_TREATMENTS_SQL,
    "day1_oxygen_flag": treatments.DAY1_OXYGEN_FLAG_SQL,
    "any_oxygen_flag": treatments.ANY_OXYGEN_FLAG_SQL,
    "treatment_flags": treatments.TREATMENT_FLAGS_SQL,
    "ventilation_duration": treatments.VENTILATION_DURATION_SQL,
    "null_negative_durations": treatments.NULL_NEGATIVE_DURATIONS_SQL,
    "icu_oxygen_flag": treatments.ICU_OXYGEN_FLAG_SQL,
    "icu_treatment_flags": treatments.ICU_TREATMENT_FLAGS_SQL,
    "treatment_use_by_icu_status": treatments.TREATMENT_USE_BY_ICU_STATUS_SQL,
    "ventilation_duration_by_outcome": treatments.VENTILATION_DURATION_BY_OUTCOME_SQL,
    "icu_stay_length_summary": treatments.ICU_STAY_LENGTH_SUMMARY_SQL,
    "body_mass_index": jobs.BODY_MASS_INDEX_SQL,
    "nutrition_status": jobs.NUTRITION_STATUS_SQL,
    "implausible_resp_nulling": jobs.IMPLAUSIBLE_RESP_NULLING_SQL,
    "vital_outlier_bounds": jobs.VITAL_OUTLIER_BOUNDS_SQL,
    "trim_vital_outliers": jobs.TRIM_VITAL_OUTLIERS_SQL,
    "duration_upper_tail": jobs.DURATION_UPPER_TAIL_SQL,
    "upper_respiratory_composite": jobs.UPPER_RESPIRATORY_COMPOSITE_SQL,
    "symptom_prevalence_by_age_band": jobs.SYMPTOM_PREVALENCE_BY_AGE_BAND_SQL,
    "comorbidity_prevalence_by_outcome": jobs.COMORBIDITY_PREVALENCE_BY_OUTCOME_SQL,
    "stream_stage_symptom_records": jobs.STREAM_STAGE_SYMPTOM_RECORDS_SQL,
    "stream_icu_status": jobs.STREAM_ICU_STATUS_SQL,
    "stream_weekly_admissions": jobs.STREAM_WEEKLY_ADMISSIONS_SQL,
    "overdue_outcome_alerts": ingest.OVERDUE_OUTCOME_ALERTS_SQL,
    "upsert_dispositions": jobs.UPSERT_DISPOSITIONS_SQL,
    "stage_domain_tables": jobs.STAGE_DOMAIN_TABLES_SQL,
}

TABLES = ("demographics", "microbiology", "pregnancy", "vital_signs", "lab_results",
          "dispositions", "encounters", "symptom_history", "interventions", "iso_countries",
          "country_income")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def snapshot(request, data_dir):
    root = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    yield root, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, snapshot, name):
    root, con = snapshot
    df = getattr(jobs, name)(spark, root)
    cols = df.columns
    got = _rows([r.asDict() for r in df.collect()], cols)
    res = con.execute(CASES[name])
    names = [d[0] for d in res.description]
    want = _rows([dict(zip(names, r)) for r in res.fetchall()], cols)
    assert got == want
