"""Outcomes (dispositions) and healthcare encounters (ICU, follow-up)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.rules import stage_expr
from wardline.functions.text import yes_no
from wardline.operators.ranking import drop_repeated_subjects, latest_record
from wardline.plans.vocabulary import FOLLOWUP_TERM, ICU_CODE, OUTCOME_STAGES

ICU_FIELDS = ["hody", "hostdy", "hoendy", "hodur", "hocdstdy"]


def outcome_expr(dsterm: str | Column = "dsterm") -> Column:
    """Harmonised outcome of a free-text disposition term.

    Two short stages on the lower-cased text; unmatched text passes
    unchanged, a blank gives null.
    """
    out = F.lower(F.col(dsterm) if isinstance(dsterm, str) else dsterm)
    for stage in OUTCOME_STAGES:
        out = stage_expr(out, stage)
    return out


def outcome_block(ds: DataFrame) -> DataFrame:
    """Outcome per subject recorded once in dispositions."""
    once = drop_repeated_subjects(
        ds.select("usubjid", "dsterm", "dsdecod", "dscdstdy", "dsdy", "dsstdy"))
    return once.select("usubjid", "dsdecod", "dscdstdy", "dsdy", "dsstdy",
                       outcome_expr("dsterm").alias("outcome"))


def outcome_term_dictionary(ds: DataFrame) -> DataFrame:
    """Distinct disposition terms, their record counts and outcomes."""
    terms = ds.filter(F.col("dsterm").isNotNull()).groupBy("dsterm").agg(
        F.count(F.lit(1)).alias("n_rows"))
    return terms.select("dsterm", "n_rows", outcome_expr("dsterm").alias("outcome"))


def icu_admission_block(ho: DataFrame, any_yes: bool = False) -> DataFrame:
    """Latest ICU answer per subject with the stay days of the same record.

    By default the latest answer wins, so a later ``N`` overrides an earlier
    ``Y``. With ``any_yes`` a subject is an ICU subject when any answer is
    ``Y``, and the stay days come from the latest record with that answer.
    """
    rows = (ho.filter(F.col("hodecod") == ICU_CODE)
            .withColumn("ever_icu", yes_no("hooccur"))
            .filter(F.col("ever_icu").isNotNull()))
    if any_yes:
        anyone = rows.groupBy("usubjid").agg(F.max("ever_icu").alias("_any"))
        rows = rows.join(anyone, "usubjid").where(F.col("ever_icu") == F.col("_any")).drop("_any")
    return latest_record(rows, ["usubjid"], "hody", ["ever_icu", *ICU_FIELDS])


def followup_hospitalised_flags(ho: DataFrame) -> DataFrame:
    """Subjects whose follow-up encounter says they were hospitalised."""
    return (ho.filter((F.col("hoterm") == FOLLOWUP_TERM) & (F.col("hooccur") == "Y"))
            .select("usubjid").distinct()
            .withColumn("fup_hospitalised", F.lit(True)))


_OUTCOME_CASE = """
  CASE WHEN o LIKE '%hospitalis%' OR o LIKE '%hospitaliz%' OR o LIKE '%ongoing%'
            OR o = 'in hospital' THEN 'ongoing care'
       WHEN o LIKE '%death%' OR o IN ('died', 'deceased', 'died (non-covid)') THEN 'death'
       WHEN o = 'alive' OR o LIKE '%discharge%' THEN 'discharge'
       WHEN o LIKE '%transfer%' OR o IN ('long term care facility', 'quarantine center')
            THEN 'transferred'
       WHEN o IN ('missing in database', 'unknown', 'not recorded') THEN 'unknown outcome'
       ELSE o END"""

_FIRST_STAGE = """
  CASE WHEN lower(dsterm) = 'palliative' THEN 'transferred'
       WHEN lower(dsterm) = 'transferred to another unit' THEN 'ongoing care'
       WHEN lower(dsterm) = '' THEN NULL
       ELSE lower(dsterm) END"""

# Reference SQL (DuckDB): outcome of subjects recorded once in dispositions.
OUTCOME_BLOCK_SQL = f"""
WITH once AS (
  SELECT * FROM dispositions
  WHERE usubjid IN (SELECT usubjid FROM dispositions GROUP BY usubjid HAVING count(*) = 1)),
s1 AS (SELECT *, {_FIRST_STAGE} AS o FROM once)
SELECT usubjid, dsdecod, dscdstdy, dsdy, dsstdy, {_OUTCOME_CASE} AS outcome FROM s1
"""

# Reference SQL (DuckDB): subjects per outcome.
OUTCOME_FREQUENCIES_SQL = f"""
SELECT outcome, count(*) AS n FROM ({OUTCOME_BLOCK_SQL}) GROUP BY outcome
"""

# Reference SQL (DuckDB): distinct disposition terms and their outcomes.
OUTCOME_TERM_DICTIONARY_SQL = f"""
WITH t AS (SELECT dsterm, count(*) AS n_rows FROM dispositions WHERE dsterm IS NOT NULL
           GROUP BY dsterm),
s1 AS (SELECT *, {_FIRST_STAGE} AS o FROM t)
SELECT dsterm, n_rows, {_OUTCOME_CASE} AS outcome FROM s1
"""

# Reference SQL (DuckDB): latest ICU answer per subject.
ICU_ADMISSION_BLOCK_SQL = """
WITH r AS (
  SELECT *, CASE hooccur WHEN 'Y' THEN true WHEN 'N' THEN false END AS ever_icu
  FROM encounters WHERE hodecod = 'INTENSIVE CARE UNIT'),
k AS (
  SELECT *, row_number() OVER (PARTITION BY usubjid ORDER BY hody DESC NULLS LAST, recno) AS rn
  FROM r WHERE ever_icu IS NOT NULL)
SELECT usubjid, ever_icu, hody, hostdy, hoendy, hodur, hocdstdy FROM k WHERE rn = 1
"""

# Reference SQL (DuckDB): subjects hospitalised according to their follow-up record.
FOLLOWUP_HOSPITALISED_FLAGS_SQL = """
SELECT DISTINCT usubjid, true AS fup_hospitalised FROM encounters
WHERE hoterm = 'Hospitalization with COVID-19 or Diagnosed with COVID19 during a hospital stay'
  AND hooccur = 'Y'
"""
