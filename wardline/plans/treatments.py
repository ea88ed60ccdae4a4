"""Treatments: harmonised in-hospital answers and the per-subject features.

``harmonized_treatments`` is the shared long table (one row per kept
record); callers build it once and materialise it.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.rules import with_word_boundaries
from wardline.functions.text import YES_NO, duration_number
from wardline.operators.cleaning import decode_values, filter_records, prefer_coded_term
from wardline.operators.dictionary import TermDictionary, build_dictionary, harmonise
from wardline.operators.ranking import common_terms, first_record
from wardline.operators.reshape import pivot_features
from wardline.session import materialise
from wardline.plans.vocabulary import (OXYGEN_GROUP, TREATMENT_CATEGORY_RULES, TREATMENT_EXCLUDED,
                                       TREATMENT_MINIMUM, TREATMENT_STAGES)

TREATMENT_COLUMNS = ["recno", "studyid", "usubjid", "treatment", "inoccur", "intrt_original",
                     "inmodify", "incat", "inevintx", "indur", "instdy", "incdstdy", "inendy",
                     "indy", "inindc"]


def treatment_answers(interventions: DataFrame) -> DataFrame:
    """Pre-specified yes/no in-hospital answers, with the raw term to harmonise.

    Answers given before admission (or with no timing) and medical-history
    records are removed; a blank timing and a null category stay. The raw
    term is the coded term when present, else the upper-cased verbatim
    term, replaced by a fixed term for some categories.
    """
    rows = filter_records(interventions, include={"inpresp": ["Y"]},
                          exclude={"inevintx": ["BEFORE HOSPITAL ADMISSION"],
                                   "incat": ["MEDICAL HISTORY"]},
                          keep_null=["incat"])
    rows = filter_records(decode_values(rows, "inoccur", YES_NO), not_null=["inoccur"])
    rows = rows.withColumn("intrt_original", F.col("intrt"))
    term = prefer_coded_term("intrt", "inmodify", null_wins=False)
    category = F.col("incat")
    for stage in TREATMENT_CATEGORY_RULES:
        chain = None
        for target, _, pattern in stage:
            cond = category == pattern
            chain = F.when(cond, F.lit(target)) if chain is None else chain.when(cond, F.lit(target))
        term = chain.otherwise(term)
    return rows.withColumn("raw_term", term)


def treatment_dictionary(answers: DataFrame, word_boundaries: bool | Collection[str] = False) -> TermDictionary:
    """Distinct raw treatment terms recoded by the eleven stages and slugged, written out."""
    stages = TREATMENT_STAGES
    if word_boundaries:
        stages = with_word_boundaries(stages, None if word_boundaries is True else word_boundaries)
    return build_dictionary(answers, "raw_term", stages, slug_profile="treatment", count_rows=True)


def treatment_term_dictionary(interventions: DataFrame) -> DataFrame:
    """Distinct raw treatment terms with record counts, canonical term and slug."""
    d = treatment_dictionary(treatment_answers(interventions))
    return d.table.select("raw_term", "n_rows", "canonical", "slug")


def harmonized_treatments(interventions: DataFrame,
                          word_boundaries: bool | Collection[str] = False,
                          keep: Collection[str] = ()) -> DataFrame:
    """Kept treatment records with their canonical slugged treatment.

    With ``word_boundaries`` rule patterns only match whole words, so ``ACE``
    no longer turns renal replacement therapy or paracetamol into a
    renin-angiotensin agent, nor ``ARV`` carvedilol into an antiviral. Given
    some patterns instead, only these match whole words, and word stems still
    match anywhere. ``keep`` names further columns of the records to return.
    """
    answers = treatment_answers(interventions)
    d = treatment_dictionary(answers, word_boundaries)
    return harmonise(answers, d, "treatment").select(*TREATMENT_COLUMNS, *keep)


def _oxygen() -> Column:
    return F.col("treatment").isin(*OXYGEN_GROUP)


def _day1() -> Column:
    return (F.col("inevintx") == "AT HOSPITAL ADMISSION") | (F.col("indy") == 1)


def day1_oxygen_flag(treat: DataFrame) -> DataFrame:
    """Any oxygen or ventilatory support at admission or on study day 1."""
    return (treat.filter(_oxygen() & _day1()).groupBy("usubjid")
            .agg(F.max("inoccur").alias("d1_oxygen_therapy")))


def any_oxygen_flag(treat: DataFrame) -> DataFrame:
    """Any oxygen or ventilatory support during the stay."""
    return (treat.filter(_oxygen()).groupBy("usubjid")
            .agg(F.max("inoccur").alias("treat_oxygen_therapy")))


def common_treatments(treat: DataFrame, minimum: int = TREATMENT_MINIMUM) -> list[str]:
    """Treatments with at least ``minimum`` records, without the excluded ones."""
    return [t for t in common_terms(treat, "treatment", minimum) if t not in TREATMENT_EXCLUDED]


def treatment_flags(treat: DataFrame, minimum: int = TREATMENT_MINIMUM,
                    common: list[str] | None = None) -> DataFrame:
    """Per subject and common treatment: whether any record says it was given."""
    common = common_treatments(treat, minimum) if common is None else common
    return (treat.filter(F.col("treatment").isin(common))
            .groupBy("usubjid", "treatment").agg(F.max("inoccur").alias("value"))
            .select("usubjid", F.concat(F.lit("treat_"), F.col("treatment")).alias("variable"),
                    "value"))


def treatment_matrix(treat: DataFrame, minimum: int = TREATMENT_MINIMUM,
                     common: list[str] | None = None) -> DataFrame:
    """Wide treat_* block, one boolean column per common treatment."""
    common = common_treatments(treat, minimum) if common is None else common
    rows = treat.filter(F.col("treatment").isin(common))
    return pivot_features(rows, "usubjid", "treatment", "inoccur", common, "treat_")


VENTILATION_KINDS = {"invasive_ventilation": "dur_imv", "non_invasive_ventilation": "dur_niv"}


def _duration_rows(treat: DataFrame) -> DataFrame:
    return (treat.filter(F.col("treatment").isin(*VENTILATION_KINDS))
            .withColumn("duration", duration_number("indur"))
            .filter(F.col("duration").isNotNull()))


def ventilation_duration(treat: DataFrame) -> DataFrame:
    """First readable duration of invasive and of non-invasive ventilation."""
    first = first_record(_duration_rows(treat), ["usubjid", "treatment"], ["duration", "recno"])
    return first.groupBy("usubjid").agg(
        *[F.max(F.when(F.col("treatment") == k, F.col("duration"))).alias(v)
          for k, v in VENTILATION_KINDS.items()])


def treatment_block(treat: DataFrame, minimum: int = TREATMENT_MINIMUM,
                    common: list[str] | None = None) -> DataFrame:
    """treat_* matrix, any oxygen, day-1 oxygen and ventilation durations per subject.

    The parts are merged with full outer joins on the subject, by which all
    of them are already partitioned.
    """
    matrix = treatment_matrix(treat, minimum, common)
    oxygen = treat.filter(_oxygen()).groupBy("usubjid").agg(
        F.max("inoccur").alias("treat_oxygen_therapy"),
        F.max(F.when(_day1(), F.col("inoccur"))).alias("d1_oxygen_therapy"))
    return matrix.join(oxygen, "usubjid", "full").join(ventilation_duration(treat), "usubjid", "full")


# ---- treatments in intensive care ----------------------------------------------

def _icu_starts(icu: DataFrame) -> DataFrame:
    return icu.filter(F.col("ever_icu") & F.col("hostdy").isNotNull()).select(
        "usubjid", F.col("hostdy").alias("_start"), F.col("hoendy").alias("_end"))


def _from_icu_start(daily: DataFrame, icu: DataFrame, bounded: bool = False) -> DataFrame:
    """Rows on or after the subject's ICU start day.

    By default there is no upper bound (treatment after ICU discharge
    counts); with ``bounded`` rows after the ICU end day are left out (a
    null end day leaves the stay open).
    """
    cond = F.col("indy") >= F.col("_start")
    if bounded:
        cond = cond & (F.col("_end").isNull() | (F.col("indy") <= F.col("_end")))
    return daily.join(_icu_starts(icu), "usubjid", "inner").filter(cond).drop("_start", "_end")


def icu_oxygen_flag(treat: DataFrame, icu: DataFrame, bounded: bool = False) -> DataFrame:
    """Oxygen or ventilatory support on or after the ICU start day.

    Records are first reduced to one row per subject and day (map-side), so
    the join sees at most one row per treatment day even for a very long
    stay.
    """
    daily = (treat.filter(_oxygen() & F.col("indy").isNotNull())
             .groupBy("usubjid", "indy").agg(F.max("inoccur").alias("inoccur")))
    return (_from_icu_start(daily, icu, bounded).groupBy("usubjid")
            .agg(F.max("inoccur").alias("icu_treat_oxygen_therapy")))


def common_icu_treatments(treat: DataFrame, minimum: int = TREATMENT_MINIMUM) -> list[str]:
    """Common treatments among dated records, counted before the ICU restriction."""
    dated = treat.filter(F.col("indy").isNotNull())
    return [t for t in common_terms(dated, "treatment", minimum) if t not in TREATMENT_EXCLUDED]


def icu_treatment_flags(treat: DataFrame, icu: DataFrame, minimum: int = TREATMENT_MINIMUM,
                        common: list[str] | None = None, bounded: bool = False) -> DataFrame:
    """Long ICU treatment answers plus the ICU oxygen flag."""
    common = common_icu_treatments(treat, minimum) if common is None else common
    daily = (treat.filter(F.col("indy").isNotNull() & F.col("treatment").isin(common))
             .groupBy("usubjid", "treatment", "indy").agg(F.max("inoccur").alias("inoccur")))
    flags = (_from_icu_start(daily, icu, bounded).groupBy("usubjid", "treatment")
             .agg(F.max("inoccur").alias("value"))
             .select("usubjid", F.concat(F.lit("icu_treat_"), F.col("treatment")).alias("variable"),
                     "value"))
    oxygen = icu_oxygen_flag(treat, icu, bounded).select(
        "usubjid", F.lit("icu_treat_oxygen_therapy").alias("variable"),
        F.col("icu_treat_oxygen_therapy").alias("value"))
    return flags.unionByName(oxygen)


def icu_treatment_window(treat: DataFrame, icu: DataFrame, common: list[str]) -> DataFrame:
    """ICU treatment answers within the stay (``value_window``) beside those from its start on (``value_open``).

    The window runs from the start day to the end day, both included. Without an
    end day, or with one before the start, it holds no record and its value is null.
    """
    ended = icu.filter(F.col("hoendy").isNotNull())
    window = icu_treatment_flags(treat, ended, common=common, bounded=True)
    return (icu_treatment_flags(treat, icu, common=common).withColumnRenamed("value", "value_open")
            .join(window.withColumnRenamed("value", "value_window"), ["usubjid", "variable"], "left")
            .select("usubjid", "variable", "value_window", "value_open"))


def icu_treatment_block(treat: DataFrame, icu: DataFrame, minimum: int = TREATMENT_MINIMUM,
                        common: list[str] | None = None) -> DataFrame:
    """Wide icu_treat_* block: one row per ICU subject with any such record."""
    common = common_icu_treatments(treat, minimum) if common is None else common
    # Written once: the occurring variables name the columns, then the same
    # rows are pivoted (at most one column per common treatment).
    long = materialise(icu_treatment_flags(treat, icu, minimum, common), "icu_treatment_flags")
    names = sorted(r[0] for r in long.select("variable").distinct().collect())
    return pivot_features(long, "usubjid", "variable", "value", names)


def _treatment_term_dictionary_sql() -> str:
    from wardline.plans.rules_sql import slug_sql, stage_case, stages_ctes
    ctes, last = stages_ctes("terms", "canonical", TREATMENT_STAGES)
    category = stage_case("incat", TREATMENT_CATEGORY_RULES[0]).replace("ELSE incat END",
                                                                         "ELSE term END")
    return f"""
WITH kept AS (
  SELECT *, CASE WHEN inmodify IS NOT NULL AND inmodify <> '' THEN inmodify
                 ELSE upper(intrt) END AS term
  FROM interventions
  WHERE inpresp = 'Y' AND inevintx <> 'BEFORE HOSPITAL ADMISSION'
    AND (incat <> 'MEDICAL HISTORY' OR incat IS NULL) AND inoccur IN ('Y', 'N')),
raw AS (SELECT {category} AS raw_term FROM kept),
terms AS (SELECT raw_term, count(*) AS n_rows, raw_term AS canonical FROM raw
          WHERE raw_term IS NOT NULL GROUP BY raw_term),
{ctes}
SELECT raw_term, n_rows, canonical, {slug_sql('canonical', replace_dash=True)} AS slug FROM {last}
"""


# Reference SQL (DuckDB): distinct raw treatment terms, counts, canonical terms and slugs.
TREATMENT_TERM_DICTIONARY_SQL = _treatment_term_dictionary_sql()


def _treatments_sql() -> str:
    """Harmonised treatment rows in SQL (rules per record) and the sets built on them."""
    from wardline.plans.rules_sql import slug_sql, stage_case, stages_ctes
    ctes, last = stages_ctes("raw", "canonical", TREATMENT_STAGES)
    category = stage_case("incat", TREATMENT_CATEGORY_RULES[0]).replace("ELSE incat END",
                                                                         "ELSE term END")
    oxygen = ", ".join(f"'{t}'" for t in OXYGEN_GROUP)
    excluded = ", ".join(f"'{t}'" for t in TREATMENT_EXCLUDED)
    return f"""
kept AS (
  SELECT *, CASE WHEN inmodify IS NOT NULL AND inmodify <> '' THEN inmodify
                 ELSE upper(intrt) END AS term
  FROM interventions
  WHERE inpresp = 'Y' AND inevintx <> 'BEFORE HOSPITAL ADMISSION'
    AND (incat <> 'MEDICAL HISTORY' OR incat IS NULL) AND inoccur IN ('Y', 'N')),
raw AS (
  SELECT recno, studyid, usubjid, inoccur = 'Y' AS occ, intrt AS intrt_original, inmodify, incat,
         inevintx, indur, instdy, incdstdy, inendy, indy, inindc, {category} AS canonical
  FROM kept),
{ctes},
tr AS (
  SELECT recno, studyid, usubjid, {slug_sql('canonical', replace_dash=True)} AS treatment,
         occ AS inoccur, intrt_original, inmodify, incat, inevintx, indur, instdy, incdstdy,
         inendy, indy, inindc
  FROM {last}),
common AS (
  SELECT treatment FROM tr GROUP BY treatment HAVING count(*) >= 10
  EXCEPT SELECT unnest([{excluded}])),
icu AS (
  SELECT usubjid, ever_icu, hostdy, hoendy FROM (
    SELECT usubjid, CASE hooccur WHEN 'Y' THEN true WHEN 'N' THEN false END AS ever_icu,
           hostdy, hoendy,
           row_number() OVER (PARTITION BY usubjid ORDER BY hody DESC NULLS LAST, recno) AS rn
    FROM encounters
    WHERE hodecod = 'INTENSIVE CARE UNIT' AND hooccur IN ('Y', 'N')) WHERE rn = 1),
in_icu AS (
  SELECT tr.* FROM tr JOIN icu USING (usubjid)
  WHERE icu.ever_icu AND tr.indy >= icu.hostdy),
icu_common AS (
  SELECT treatment FROM tr WHERE indy IS NOT NULL GROUP BY treatment HAVING count(*) >= 10
  EXCEPT SELECT unnest([{excluded}])),
icu_oxygen AS (
  SELECT usubjid, bool_or(inoccur) AS icu_treat_oxygen_therapy FROM in_icu
  WHERE treatment IN ({oxygen}) GROUP BY usubjid),
durations AS (
  SELECT usubjid,
         max(d) FILTER (WHERE treatment = 'invasive_ventilation') AS dur_imv,
         max(d) FILTER (WHERE treatment = 'non_invasive_ventilation') AS dur_niv
  FROM (
    SELECT usubjid, treatment, d,
           row_number() OVER (PARTITION BY usubjid, treatment ORDER BY recno) AS rn
    FROM (SELECT usubjid, treatment, recno,
                 CASE WHEN regexp_matches(regexp_replace(indur, '[^0-9.]', '', 'g'),
                                          '^([0-9]+\\.?[0-9]*|\\.[0-9]+)$')
                      THEN CAST(regexp_replace(indur, '[^0-9.]', '', 'g') AS DOUBLE) END AS d
          FROM tr WHERE treatment IN ('invasive_ventilation', 'non_invasive_ventilation'))
    WHERE d IS NOT NULL)
  WHERE rn = 1 GROUP BY usubjid),
treat_flags AS (
  SELECT usubjid, 'treat_' || treatment AS variable, bool_or(inoccur) AS value
  FROM tr WHERE treatment IN (SELECT treatment FROM common) GROUP BY usubjid, treatment)"""


def _treatment_queries_sql() -> dict[str, str]:
    from wardline.plans.encounters import OUTCOME_BLOCK_SQL
    base = "WITH " + _treatments_sql()
    oxygen = ", ".join(f"'{t}'" for t in OXYGEN_GROUP)
    return {
        "harmonized_treatments": f"{base}\nSELECT * FROM tr",
        "day1_oxygen_flag": f"""{base}
SELECT usubjid, bool_or(inoccur) AS d1_oxygen_therapy FROM tr
WHERE treatment IN ({oxygen}) AND (inevintx = 'AT HOSPITAL ADMISSION' OR indy = 1)
GROUP BY usubjid""",
        "any_oxygen_flag": f"""{base}
SELECT usubjid, bool_or(inoccur) AS treat_oxygen_therapy FROM tr
WHERE treatment IN ({oxygen}) GROUP BY usubjid""",
        "treatment_flags": f"{base}\nSELECT * FROM treat_flags",
        "ventilation_duration": f"{base}\nSELECT * FROM durations",
        "null_negative_durations": f"""{base}
SELECT usubjid, CASE WHEN dur_imv >= 0 THEN dur_imv END AS dur_imv,
       CASE WHEN dur_niv >= 0 THEN dur_niv END AS dur_niv FROM durations""",
        "icu_oxygen_flag": f"{base}\nSELECT * FROM icu_oxygen",
        "icu_treatment_flags": f"""{base}
SELECT usubjid, 'icu_treat_' || treatment AS variable, bool_or(inoccur) AS value
FROM in_icu WHERE treatment IN (SELECT treatment FROM icu_common) GROUP BY usubjid, treatment
UNION ALL
SELECT usubjid, 'icu_treat_oxygen_therapy', icu_treat_oxygen_therapy FROM icu_oxygen""",
        "treatment_use_by_icu_status": f"""{base}
SELECT f.variable, icu.ever_icu, count(*) AS n_answered, count(*) FILTER (WHERE f.value) AS n_yes,
       count(*) FILTER (WHERE f.value) / count(*) AS share
FROM treat_flags f LEFT JOIN icu USING (usubjid) GROUP BY 1, 2""",
        "ventilation_duration_by_outcome": f"""{base}, o AS ({OUTCOME_BLOCK_SQL})
SELECT o.outcome, count(d.dur_imv) AS n_imv, quantile_cont(d.dur_imv, 0.5) AS median_imv,
       count(d.dur_niv) AS n_niv, quantile_cont(d.dur_niv, 0.5) AS median_niv
FROM durations d LEFT JOIN o USING (usubjid) GROUP BY o.outcome""",
        "icu_stay_length_summary": f"""{base}, o AS ({OUTCOME_BLOCK_SQL})
SELECT o.outcome, count(*) AS n_subjects, avg(hoendy - hostdy) AS mean_icu_days,
       quantile_cont(hoendy - hostdy, 0.5) AS median_icu_days
FROM icu LEFT JOIN o USING (usubjid)
WHERE icu.ever_icu AND hostdy IS NOT NULL AND hoendy IS NOT NULL GROUP BY o.outcome""",
    }


_TREATMENT_SQL = _treatment_queries_sql()

# Reference SQL (DuckDB): harmonised in-hospital treatment records.
HARMONIZED_TREATMENTS_SQL = _TREATMENT_SQL["harmonized_treatments"]
# Reference SQL (DuckDB): oxygen support at admission or on day 1.
DAY1_OXYGEN_FLAG_SQL = _TREATMENT_SQL["day1_oxygen_flag"]
# Reference SQL (DuckDB): oxygen support during the stay.
ANY_OXYGEN_FLAG_SQL = _TREATMENT_SQL["any_oxygen_flag"]
# Reference SQL (DuckDB): per subject and common treatment, whether given.
TREATMENT_FLAGS_SQL = _TREATMENT_SQL["treatment_flags"]
# Reference SQL (DuckDB): first readable ventilation durations.
VENTILATION_DURATION_SQL = _TREATMENT_SQL["ventilation_duration"]
# Reference SQL (DuckDB): ventilation durations with negatives nulled.
NULL_NEGATIVE_DURATIONS_SQL = _TREATMENT_SQL["null_negative_durations"]
# Reference SQL (DuckDB): oxygen support from the ICU start day on.
ICU_OXYGEN_FLAG_SQL = _TREATMENT_SQL["icu_oxygen_flag"]
# Reference SQL (DuckDB): ICU treatments of common treatments plus ICU oxygen.
ICU_TREATMENT_FLAGS_SQL = _TREATMENT_SQL["icu_treatment_flags"]
# Reference SQL (DuckDB): treatment use among ICU and non-ICU subjects.
TREATMENT_USE_BY_ICU_STATUS_SQL = _TREATMENT_SQL["treatment_use_by_icu_status"]
# Reference SQL (DuckDB): median ventilation durations per outcome.
VENTILATION_DURATION_BY_OUTCOME_SQL = _TREATMENT_SQL["ventilation_duration_by_outcome"]
# Reference SQL (DuckDB): ICU stay length per outcome.
ICU_STAY_LENGTH_SUMMARY_SQL = _TREATMENT_SQL["icu_stay_length_summary"]
