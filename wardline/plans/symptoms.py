"""Symptoms and comorbidities: harmonised terms and the per-subject features.

``harmonized_clinical_terms`` is the shared long table (one row per subject
and canonical term); every other function here reads it, so callers build it
once and materialise it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.text import YES_NO, study_of
from wardline.operators.cleaning import (decode_values, filter_records, override_by_condition,
                                         prefer_coded_term)
from wardline.functions.rules import matches_any, with_word_boundaries
from wardline.operators.closest import closest_terms
from wardline.operators.dictionary import TermDictionary, build_dictionary, harmonise
from wardline.operators.ranking import common_terms, first_record, preferred_record
from wardline.operators.reshape import pivot_features
from wardline.plans.vocabulary import (CLINICAL_TERM_STAGES, COMORBIDITY_MINIMUM, FOLLOWUP_STUDY,
                                       SA_ACUTE_ILLNESS, SA_ADMISSION, SA_CATEGORIES,
                                       SA_CLINICAL_DIAGNOSIS, SA_MEDICAL_HISTORY, SYMPTOM_MINIMUM)

SA_FIELDS = ["studyid", "saterm", "sacat", "sapresp", "saoccur", "sady", "sastdy", "sadur",
             "satpt", "recno"]
EXCLUDED_SYMPTOM = "covid-19_symptoms"


def clinical_answers(sa: DataFrame, null_wins: bool = True) -> DataFrame:
    """Yes/no answers in the four kept categories with their raw term.

    The clinical-diagnosis term sets its own category; the term is the coded
    term when non-blank, null when the coded term is null, else the
    upper-cased verbatim term.
    """
    # Implied by the filters below but stated on source columns, so the scan can skip rows.
    scan = sa.filter((F.col("sacat").isin(*SA_CATEGORIES) | (F.col("saterm") == SA_CLINICAL_DIAGNOSIS))
                     & F.col("saoccur").isin(*YES_NO))
    rows = override_by_condition(
        scan, "sacat", [(F.col("saterm") == SA_CLINICAL_DIAGNOSIS, F.lit(SA_CLINICAL_DIAGNOSIS))])
    rows = filter_records(decode_values(filter_records(rows, include={"sacat": SA_CATEGORIES}),
                                        "saoccur", YES_NO), not_null=["saoccur"])
    return rows.withColumn("raw_term", prefer_coded_term("saterm", "samodify", null_wins=null_wins))


def clinical_term_dictionary(answers: DataFrame, word_boundaries: bool = False) -> TermDictionary:
    """Distinct raw terms recoded by the ten stages and slugged, written out."""
    stages = with_word_boundaries(CLINICAL_TERM_STAGES) if word_boundaries else CLINICAL_TERM_STAGES
    return build_dictionary(answers, "raw_term", stages, slug_profile="clinical_term",
                            count_rows=True)


def symptom_term_dictionary(sa: DataFrame) -> DataFrame:
    """Distinct raw terms with record counts, canonical term and slug."""
    d = clinical_term_dictionary(clinical_answers(sa))
    return d.table.select("raw_term", "n_rows", "canonical", "slug")


def closest_known_terms(dictionary: DataFrame, terms: DataFrame, term: str) -> DataFrame:
    """Suggest the closest known term for each of ``terms`` that is neither known nor matched by any rule.

    ``dictionary`` is a written :func:`symptom_term_dictionary`. Terms that differ
    from all known ones in more than two characters get no suggestion.
    """
    unmatched = terms.where(~matches_any(F.col(term), CLINICAL_TERM_STAGES)).join(
        dictionary, F.col(term) == F.col("raw_term"), "left_anti")
    return closest_terms(unmatched, dictionary.select("raw_term", "n_rows", "canonical"), term, "raw_term", "n_rows"
                         ).select(term, F.col("raw_term").alias("closest_term"), "distance", "canonical")


def harmonized_clinical_terms(sa: DataFrame, by_category: bool = False, null_wins: bool = True,
                              word_boundaries: bool = False) -> DataFrame:
    """One row per subject and slugged term, a yes answer preferred.

    Among a subject's rows for a term the earliest yes row is kept, else
    the earliest row; a null term is a value of its own. Options: with
    ``by_category`` the choice is made per category too, so a history row
    cannot displace an admission symptom; ``null_wins=False`` keeps the
    verbatim term when the coded term is null; ``word_boundaries`` anchors
    the rule patterns at word boundaries (so ``HIV`` no longer matches
    ``SHIVERING``).
    """
    answers = clinical_answers(sa, null_wins=null_wins)
    d = clinical_term_dictionary(answers, word_boundaries)
    terms = harmonise(answers.drop("saterm"), d, "saterm")
    keys = ["usubjid", "saterm", "sacat"] if by_category else ["usubjid", "saterm"]
    kept = preferred_record(terms, keys, "saoccur", SA_FIELDS)
    return kept.select("usubjid", *SA_FIELDS)


def followup_cohort_counts(terms: DataFrame) -> DataFrame:
    """Harmonised rows of the follow-up cohort of one study against all others."""
    cohort = (F.col("studyid") == FOLLOWUP_STUDY) & (F.col("satpt") == "FOLLOW-UP")
    label = F.when(cohort, F.lit("fup_southafrica")).when(~cohort, F.lit("other"))
    return (terms.select(label.alias("fup_comorb")).filter(F.col("fup_comorb").isNotNull())
            .groupBy("fup_comorb").agg(F.count(F.lit(1)).alias("n")))


# ---- comorbidities -----------------------------------------------------------------

def history_rows(terms: DataFrame) -> DataFrame:
    """Medical-history answers, before the minimum count."""
    return terms.filter((F.col("sacat") == SA_MEDICAL_HISTORY) & F.col("saterm").isNotNull())


def common_comorbidities(terms: DataFrame, minimum: int = COMORBIDITY_MINIMUM) -> list[str]:
    """Sorted medical-history terms with at least ``minimum`` answers."""
    return common_terms(history_rows(terms), "saterm", minimum)


def comorbidity_flags(terms: DataFrame, minimum: int = COMORBIDITY_MINIMUM,
                      common: list[str] | None = None) -> DataFrame:
    """Long comorbidity answers of common medical-history terms."""
    common = common_comorbidities(terms, minimum) if common is None else common
    return (history_rows(terms).filter(F.col("saterm").isin(common))
            .select("usubjid", F.concat(F.lit("comorbid_"), F.col("saterm")).alias("variable"),
                    F.col("saoccur").alias("value")))


def comorbidity_matrix(terms: DataFrame, minimum: int = COMORBIDITY_MINIMUM,
                       common: list[str] | None = None) -> DataFrame:
    """Wide comorbid_* block, one boolean column per common term."""
    common = common_comorbidities(terms, minimum) if common is None else common
    rows = history_rows(terms).filter(F.col("saterm").isin(common))
    return pivot_features(rows, "usubjid", "saterm", "saoccur", common, "comorbid_")


# ---- admission symptoms ------------------------------------------------------------

def with_followup(terms: DataFrame, followup: DataFrame) -> DataFrame:
    """Attach the follow-up hospitalisation flag (null when absent)."""
    return terms.join(followup.select("usubjid", "fup_hospitalised"), "usubjid", "left")


def _outside_followup_study() -> Column:
    return study_of("usubjid") != FOLLOWUP_STUDY


def symptom_row_condition() -> Column:
    """Rows that feed the symptoms_* matrix, before the minimum count."""
    category = ((F.col("sacat") == SA_ADMISSION)
                | ((F.col("sacat") == SA_ACUTE_ILLNESS) & F.col("fup_hospitalised").eqNullSafe(True)))
    return (_outside_followup_study() & F.col("saterm").isNotNull()
            & (F.col("saterm") != EXCLUDED_SYMPTOM) & category)


def common_symptom_terms(terms_fup: DataFrame, minimum: int = SYMPTOM_MINIMUM) -> DataFrame:
    """Per symptom term: answers, yes answers and whether it reaches the minimum."""
    rows = terms_fup.filter(symptom_row_condition())
    return (rows.groupBy("saterm")
            .agg(F.count(F.lit(1)).alias("n_answers"), F.count_if(F.col("saoccur")).alias("n_yes"))
            .withColumn("is_common", F.col("n_answers") >= minimum))


def common_symptoms(terms_fup: DataFrame, minimum: int = SYMPTOM_MINIMUM) -> list[str]:
    """Sorted admission symptom terms with at least ``minimum`` answers."""
    return common_terms(terms_fup.filter(symptom_row_condition()), "saterm", minimum)


def symptom_flags(terms_fup: DataFrame, minimum: int = SYMPTOM_MINIMUM,
                  common: list[str] | None = None) -> DataFrame:
    """Long admission-symptom answers of common terms."""
    common = common_symptoms(terms_fup, minimum) if common is None else common
    return (terms_fup.filter(symptom_row_condition() & F.col("saterm").isin(common))
            .select("usubjid", F.concat(F.lit("symptoms_"), F.col("saterm")).alias("variable"),
                    F.col("saoccur").alias("value")))


def _onset_rows() -> Column:
    return (F.col("sacat") == SA_ADMISSION) & F.col("saoccur")


def symptom_onset_day(terms: DataFrame) -> DataFrame:
    """Onset day from the first positive admission symptom record (file order)."""
    first = first_record(terms.filter(_onset_rows()), ["usubjid"], ["sastdy", "recno"])
    return first.select("usubjid", F.col("sastdy").alias("date_onset"))


def _diagnosis_answer() -> Column:
    return F.when(F.col("sapresp").isNull(), F.lit(True)).otherwise(F.col("saoccur"))


def clinical_diagnosis_flag(terms: DataFrame) -> DataFrame:
    """Whether the disease was clinically diagnosed; a null pre-specified mark counts as yes."""
    return (terms.filter(F.col("sacat") == SA_CLINICAL_DIAGNOSIS).groupBy("usubjid")
            .agg(F.max(_diagnosis_answer()).alias("clin_diag_covid_19")))


def _symptomatic_rows() -> Column:
    return (F.col("sacat") == SA_ADMISSION) & _outside_followup_study()


def _symptomatic_answer() -> Column:
    return F.when(F.col("saterm").eqNullSafe("asymptomatic"), ~F.col("saoccur")).otherwise(
        F.col("saoccur"))


def symptomatic_status(terms: DataFrame) -> DataFrame:
    """Whether any admission symptom was present; the asymptomatic answer is inverted."""
    return (terms.filter(_symptomatic_rows()).groupBy("usubjid")
            .agg(F.max(_symptomatic_answer()).alias("symptomatic")))


def symptom_block(terms_fup: DataFrame, minimum: int = SYMPTOM_MINIMUM,
                  common: list[str] | None = None) -> DataFrame:
    """Onset day, clinical diagnosis, symptomatic status and symptoms_* per subject.

    The first three are one aggregate over the harmonised rows; the pivoted
    answers join it on the subject, by which both are already partitioned.
    """
    common = common_symptoms(terms_fup, minimum) if common is None else common
    onset_c = _onset_rows()
    diag_c = F.col("sacat") == SA_CLINICAL_DIAGNOSIS
    sympt_c = _symptomatic_rows()
    # The first positive admission record by record number (unique per record).
    onset = F.min_by(F.when(onset_c, F.col("sastdy")), F.when(onset_c, F.col("recno")))
    status = terms_fup.filter(onset_c | diag_c | sympt_c).groupBy("usubjid").agg(
        onset.alias("date_onset"),
        F.max(F.when(diag_c, _diagnosis_answer())).alias("clin_diag_covid_19"),
        F.max(F.when(sympt_c, _symptomatic_answer())).alias("symptomatic"))
    answers = terms_fup.filter(symptom_row_condition() & F.col("saterm").isin(common))
    return status.join(pivot_features(answers, "usubjid", "saterm", "saoccur", common, "symptoms_"), "usubjid", "full")



def _symptom_term_dictionary_sql() -> str:
    from wardline.plans.rules_sql import slug_sql, stages_ctes
    ctes, last = stages_ctes("terms", "canonical", CLINICAL_TERM_STAGES)
    return f"""
WITH answers AS (
  SELECT *, CASE WHEN saterm = 'CLINICALLY-DIAGNOSED COVID-19' THEN saterm ELSE sacat END AS cat
  FROM symptom_history),
raw AS (
  SELECT CASE WHEN samodify IS NULL THEN NULL WHEN samodify <> '' THEN samodify
              ELSE upper(saterm) END AS raw_term
  FROM answers
  WHERE cat IN ('MEDICAL HISTORY', 'SIGNS AND SYMPTOMS AT HOSPITAL ADMISSION',
                'CLINICALLY-DIAGNOSED COVID-19',
                'SIGNS AND SYMPTOMS AT INITIAL ACUTE COVID-19 ILLNESS')
    AND saoccur IN ('Y', 'N')),
terms AS (SELECT raw_term, count(*) AS n_rows, raw_term AS canonical FROM raw
          WHERE raw_term IS NOT NULL GROUP BY raw_term),
{ctes}
SELECT raw_term, n_rows, canonical, {slug_sql('canonical', replace_dash=False)} AS slug FROM {last}
"""


# Reference SQL (DuckDB): distinct raw symptom terms, counts, canonical terms and slugs.
SYMPTOM_TERM_DICTIONARY_SQL = _symptom_term_dictionary_sql()


def _clinical_terms_sql() -> str:
    """Harmonised symptom rows in SQL: rules per record, then a yes-first file-order pick."""
    from wardline.plans.rules_sql import slug_sql, stages_ctes
    ctes, last = stages_ctes("raw", "canonical", CLINICAL_TERM_STAGES)
    return f"""
answers AS (
  SELECT *, CASE WHEN saterm = 'CLINICALLY-DIAGNOSED COVID-19' THEN saterm ELSE sacat END AS cat
  FROM symptom_history),
raw AS (
  SELECT usubjid, studyid, cat AS sacat, sapresp, saoccur = 'Y' AS occ, sady, sastdy, sadur, satpt,
         recno,
         CASE WHEN samodify IS NULL THEN NULL WHEN samodify <> '' THEN samodify
              ELSE upper(saterm) END AS canonical
  FROM answers
  WHERE cat IN ('MEDICAL HISTORY', 'SIGNS AND SYMPTOMS AT HOSPITAL ADMISSION',
                'CLINICALLY-DIAGNOSED COVID-19',
                'SIGNS AND SYMPTOMS AT INITIAL ACUTE COVID-19 ILLNESS')
    AND saoccur IN ('Y', 'N')),
{ctes},
slugged AS (SELECT *, {slug_sql('canonical', replace_dash=False)} AS term FROM {last}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY usubjid, term ORDER BY occ DESC, recno) AS rn
  FROM slugged),
ct AS (
  SELECT usubjid, studyid, term AS saterm, sacat, sapresp, occ AS saoccur, sady, sastdy, sadur,
         satpt, recno
  FROM ranked WHERE rn = 1),
fup AS (
  SELECT DISTINCT usubjid FROM encounters
  WHERE hoterm = 'Hospitalization with COVID-19 or Diagnosed with COVID19 during a hospital stay'
    AND hooccur = 'Y'),
sym_rows AS (
  SELECT * FROM ct
  WHERE substr(usubjid, 1, 7) <> 'CVZXZMV' AND saterm IS NOT NULL
    AND saterm <> 'covid-19_symptoms'
    AND (sacat = 'SIGNS AND SYMPTOMS AT HOSPITAL ADMISSION'
         OR (sacat = 'SIGNS AND SYMPTOMS AT INITIAL ACUTE COVID-19 ILLNESS'
             AND usubjid IN (SELECT usubjid FROM fup)))),
sym_flags AS (
  SELECT usubjid, 'symptoms_' || saterm AS variable, saoccur AS value FROM sym_rows
  WHERE saterm IN (SELECT saterm FROM sym_rows GROUP BY saterm HAVING count(*) >= 100)),
mh_rows AS (SELECT * FROM ct WHERE sacat = 'MEDICAL HISTORY' AND saterm IS NOT NULL),
comorb_flags AS (
  SELECT usubjid, 'comorbid_' || saterm AS variable, saoccur AS value FROM mh_rows
  WHERE saterm IN (SELECT saterm FROM mh_rows GROUP BY saterm HAVING count(*) >= 100)),
onset AS (
  SELECT usubjid, sastdy AS date_onset FROM (
    SELECT usubjid, sastdy, row_number() OVER (PARTITION BY usubjid ORDER BY recno) AS rn
    FROM ct WHERE sacat = 'SIGNS AND SYMPTOMS AT HOSPITAL ADMISSION' AND saoccur) WHERE rn = 1)"""


def _symptom_queries_sql() -> dict[str, str]:
    base = "WITH " + _clinical_terms_sql()
    return {
        "harmonized_clinical_terms": f"{base}\nSELECT * FROM ct",
        "followup_cohort_counts": f"""{base},
l AS (SELECT CASE WHEN studyid = 'CVZXZMV' AND satpt = 'FOLLOW-UP' THEN 'fup_southafrica'
                  WHEN NOT (studyid = 'CVZXZMV' AND satpt = 'FOLLOW-UP') THEN 'other' END AS f
      FROM ct)
SELECT f AS fup_comorb, count(*) AS n FROM l WHERE f IS NOT NULL GROUP BY f""",
        "comorbidity_flags": f"{base}\nSELECT * FROM comorb_flags",
        "symptom_flags": f"{base}\nSELECT * FROM sym_flags",
        "common_symptom_terms": f"""{base}
SELECT saterm, count(*) AS n_answers, count(*) FILTER (WHERE saoccur) AS n_yes,
       count(*) >= 100 AS is_common
FROM sym_rows GROUP BY saterm""",
        "symptom_onset_day": f"{base}\nSELECT * FROM onset",
        "onset_to_admission_days": f"""{base}
SELECT date_onset, count(*) AS n_subjects FROM onset GROUP BY date_onset""",
        "clinical_diagnosis_flag": f"""{base}
SELECT usubjid, bool_or(CASE WHEN sapresp IS NULL THEN true ELSE saoccur END) AS clin_diag_covid_19
FROM ct WHERE sacat = 'CLINICALLY-DIAGNOSED COVID-19' GROUP BY usubjid""",
        "symptomatic_status": f"""{base}
SELECT usubjid,
       bool_or(CASE WHEN saterm = 'asymptomatic' THEN NOT saoccur ELSE saoccur END) AS symptomatic
FROM ct WHERE sacat = 'SIGNS AND SYMPTOMS AT HOSPITAL ADMISSION'
  AND substr(usubjid, 1, 7) <> 'CVZXZMV'
GROUP BY usubjid""",
    }


_SYMPTOM_SQL = _symptom_queries_sql()

# Reference SQL (DuckDB): harmonised symptom and comorbidity answers, one row per subject and term.
HARMONIZED_CLINICAL_TERMS_SQL = _SYMPTOM_SQL["harmonized_clinical_terms"]
# Reference SQL (DuckDB): harmonised rows of the follow-up cohort against all others.
FOLLOWUP_COHORT_COUNTS_SQL = _SYMPTOM_SQL["followup_cohort_counts"]
# Reference SQL (DuckDB): long comorbidity answers of common medical-history terms.
COMORBIDITY_FLAGS_SQL = _SYMPTOM_SQL["comorbidity_flags"]
# Reference SQL (DuckDB): long admission-symptom answers of common terms.
SYMPTOM_FLAGS_SQL = _SYMPTOM_SQL["symptom_flags"]
# Reference SQL (DuckDB): answers per admission symptom term and the minimum test.
COMMON_SYMPTOM_TERMS_SQL = _SYMPTOM_SQL["common_symptom_terms"]
# Reference SQL (DuckDB): onset day from the first positive admission record.
SYMPTOM_ONSET_DAY_SQL = _SYMPTOM_SQL["symptom_onset_day"]
# Reference SQL (DuckDB): subjects per onset day.
ONSET_TO_ADMISSION_DAYS_SQL = _SYMPTOM_SQL["onset_to_admission_days"]
# Reference SQL (DuckDB): clinical diagnosis per subject.
CLINICAL_DIAGNOSIS_FLAG_SQL = _SYMPTOM_SQL["clinical_diagnosis_flag"]
# Reference SQL (DuckDB): symptomatic status per subject.
SYMPTOMATIC_STATUS_SQL = _SYMPTOM_SQL["symptomatic_status"]
