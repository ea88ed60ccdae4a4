"""Admission vital signs and laboratory results, and pregnancy indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.text import is_unparseable, study_of, to_number, yes_no
from wardline.operators.cleaning import (filter_records, limits_expr, null_out_of_range,
                                         override_by_condition, qualify_test_code, rescale_units)
from wardline.operators.ranking import first_record, latest_record
from wardline.operators.reshape import any_positive, pivot_features, unpivot_features
from wardline.plans.vocabulary import (LAB_ADMISSION, LAB_DAY1_STUDIES, LAB_LIMITS, LAB_RESCALED,
                                       LAB_TESTS, OXYSAT_COMBINED_SOURCES, VITAL_CATEGORIES,
                                       VITAL_LIMITS)

LAB_COLUMNS = tuple(f"lab_{t.lower()}" for t in sorted(LAB_TESTS))


def pregnancy_flags(rp: DataFrame, collapse: bool = False) -> DataFrame:
    """One row per pregnancy-indicator record (not deduplicated).

    Repeated indicator records repeat the subject in the patient table; with
    ``collapse`` there is one row per subject, any yes answer winning.
    """
    rows = (rp.filter(F.col("rptestcd") == "PREGIND")
            .select("usubjid", yes_no("rpstresc").alias("comorbid_pregnancy")))
    return any_positive(rows, ["usubjid"], "comorbid_pregnancy") if collapse else rows


def vital_signs_latest(vs: DataFrame) -> DataFrame:
    """Latest valid admission value per subject and test, in long form.

    Values are plain numbers inside the test's limits; saturation is named
    by its oxygen source, and a combined ``vs_oxysat`` row is added when the
    kept source is oxygen therapy, room air or blank.
    """
    rows = (vs.filter(F.col("vscat").isin(*VITAL_CATEGORIES))
            .withColumn("value", limits_expr(F.col("vstestcd"), to_number("vsstresn"), VITAL_LIMITS))
            .filter(F.col("value").isNotNull()))
    kept = latest_record(rows, ["usubjid", "vstestcd"], "vsdy",
                         ["value", "vso2src", "vsdy", "recno"])
    variable = F.concat(F.lit("vs_"), qualify_test_code("vstestcd", "vso2src", "OXYSAT"))
    # The combined saturation row comes from the same pass: kept rows whose
    # source feeds it expand to two variables.
    names = F.when(variable.isin(*OXYSAT_COMBINED_SOURCES),
                   F.array(variable, F.lit("vs_oxysat"))).otherwise(F.array(variable))
    return kept.select("usubjid", F.explode(names).alias("variable"), "value")


def vital_signs_block(long: DataFrame, variables: list[str]) -> DataFrame:
    """Wide vs_* block, one column per listed variable."""
    return pivot_features(long, "usubjid", "variable", "value", variables)


def _lab_admission_rows(lb: DataFrame) -> DataFrame:
    """Admission records of the ten tests with a numeric result.

    Day-1 records of the listed studies count as admission records.
    """
    day1 = (F.col("lbdy") == 1) & study_of("usubjid").isin(*LAB_DAY1_STUDIES)
    # Implied by the category test below but stated on source columns for scan pushdown.
    scan = lb.filter((F.col("lbcat") == LAB_ADMISSION) | (F.col("lbdy") == 1))
    rows = override_by_condition(scan, "lbcat", [(day1, F.lit(LAB_ADMISSION))])
    rows = filter_records(rows, include={"lbtestcd": LAB_TESTS, "lbcat": [LAB_ADMISSION]})
    return filter_records(rows.withColumn("value", to_number("lborres")), not_null=["value"])


def laboratory_long(lb: DataFrame) -> DataFrame:
    """First numeric admission value per subject and test, rescaled, range-checked."""
    first = first_record(_lab_admission_rows(lb), ["usubjid", "lbtestcd"], ["value", "recno"])
    checked = null_out_of_range(rescale_units(first, "lbtestcd", "value", LAB_RESCALED),
                                "lbtestcd", "value", LAB_LIMITS)
    return checked.select("usubjid", F.concat(F.lit("lab_"), F.lower("lbtestcd")).alias("variable"),
                          "value")


def laboratory_block(lb: DataFrame) -> DataFrame:
    """One row per subject with any kept test, one ``lab_*`` column per test."""
    return pivot_features(laboratory_long(lb), "usubjid", "variable", "value", LAB_COLUMNS)


def lab_values_long(block: DataFrame) -> DataFrame:
    """Ten rows per laboratory-block row, nulls kept."""
    return unpivot_features(block, ["usubjid"], list(LAB_COLUMNS))


def quarantine_unparseable_results(vs: DataFrame, lb: DataFrame) -> DataFrame:
    """Result texts that are not plain numbers, once per source record."""
    v = (vs.filter(is_unparseable("vsstresn"))
         .select(F.lit("vital_signs").alias("table_name"), "recno", "usubjid",
                 F.col("vstestcd").alias("test"), F.col("vsstresn").alias("raw_result")))
    lab = (lb.filter(is_unparseable("lborres"))
           .select(F.lit("lab_results").alias("table_name"), "recno", "usubjid",
                   F.col("lbtestcd").alias("test"), F.col("lborres").alias("raw_result")))
    return v.unionByName(lab).dropDuplicates(["table_name", "recno"])


_PLAIN_SQL = r"'^ *[+-]?[0-9]+(\.[0-9]+)? *$'"

# Reference SQL (DuckDB): pregnancy indicator records.
PREGNANCY_FLAGS_SQL = """
SELECT usubjid, CASE rpstresc WHEN 'Y' THEN true WHEN 'N' THEN false END AS comorbid_pregnancy
FROM pregnancy WHERE rptestcd = 'PREGIND'
"""

# Reference SQL (DuckDB): first numeric admission value per subject and test, wide.
LABORATORY_BLOCK_SQL = f"""
WITH r AS (
  SELECT usubjid, lbtestcd, recno, TRY_CAST(trim(lborres) AS DOUBLE) AS v
  FROM lab_results
  WHERE lbtestcd IN ('ALT','AST','BILI','APTT','CRP','PT','UREAN','NEUT','LYM','WBC')
    AND (CASE WHEN lbdy = 1 AND substr(usubjid, 1, 7) IN
                   ('CVCCPUK','CVMEWUS','CORE','CVTDWXD','CVTTYLU','CVZXZMV','CVKBQEI','CVVECMO','CVBCFGF')
              THEN 'LABORATORY RESULTS ON ADMISSION' ELSE lbcat END) = 'LABORATORY RESULTS ON ADMISSION'
    AND regexp_matches(lborres, {_PLAIN_SQL})),
f AS (SELECT *, row_number() OVER (PARTITION BY usubjid, lbtestcd ORDER BY recno) AS rn FROM r),
s AS (SELECT usubjid, lbtestcd,
             CASE WHEN lbtestcd IN ('NEUT','LYM','WBC') AND v > 100 THEN v / 1000 ELSE v END AS v
      FROM f WHERE rn = 1),
c AS (SELECT usubjid, lbtestcd,
             CASE WHEN (lbtestcd IN ('ALT','AST','BILI','APTT') AND v BETWEEN 0 AND 2000)
                    OR (lbtestcd = 'CRP' AND v BETWEEN 0 AND 500)
                    OR (lbtestcd = 'PT' AND v BETWEEN 0 AND 105)
                    OR (lbtestcd IN ('UREAN','NEUT','LYM','WBC') AND v BETWEEN 0 AND 100)
                  THEN v END AS v
      FROM s)
SELECT usubjid,
       max(v) FILTER (WHERE lbtestcd = 'ALT') AS lab_alt,
       max(v) FILTER (WHERE lbtestcd = 'APTT') AS lab_aptt,
       max(v) FILTER (WHERE lbtestcd = 'AST') AS lab_ast,
       max(v) FILTER (WHERE lbtestcd = 'BILI') AS lab_bili,
       max(v) FILTER (WHERE lbtestcd = 'CRP') AS lab_crp,
       max(v) FILTER (WHERE lbtestcd = 'LYM') AS lab_lym,
       max(v) FILTER (WHERE lbtestcd = 'NEUT') AS lab_neut,
       max(v) FILTER (WHERE lbtestcd = 'PT') AS lab_pt,
       max(v) FILTER (WHERE lbtestcd = 'UREAN') AS lab_urean,
       max(v) FILTER (WHERE lbtestcd = 'WBC') AS lab_wbc
FROM c GROUP BY usubjid
"""

# Reference SQL (DuckDB): latest valid admission vital sign per subject and test, long.
VITAL_SIGNS_LATEST_SQL = f"""
WITH r AS (
  SELECT usubjid, vstestcd, vso2src, vsdy, recno, TRY_CAST(trim(vsstresn) AS DOUBLE) AS v0
  FROM vital_signs
  WHERE vscat IN ('SIGNS AND SYMPTOMS AT HOSPITAL ADMISSION', 'SIGNS AND SYMPTOMS AT ADMISSION')
    AND regexp_matches(vsstresn, {_PLAIN_SQL})),
c AS (
  SELECT *, CASE
      WHEN vstestcd = 'OXYSAT' THEN CASE WHEN v0 BETWEEN 1 AND 100 THEN v0 END
      WHEN vstestcd = 'TEMP' THEN CASE WHEN v0 BETWEEN 30 AND 44 THEN v0 END
      WHEN vstestcd = 'RESP' THEN CASE WHEN v0 BETWEEN 0 AND 60 THEN v0 END
      WHEN vstestcd IN ('BMI', 'MUARMCIR') THEN CASE WHEN v0 BETWEEN 0 AND 100 THEN v0 END
      WHEN vstestcd IN ('HEIGHT', 'HR', 'MAP', 'PULSE', 'SYSBP')
           THEN CASE WHEN v0 BETWEEN 0 AND 250 THEN v0 END
      WHEN vstestcd IN ('DIABP', 'WEIGHT') THEN CASE WHEN v0 BETWEEN 0 AND 300 THEN v0 END
      ELSE v0 END AS v
  FROM r),
k AS (
  SELECT *, row_number() OVER (PARTITION BY usubjid, vstestcd
                               ORDER BY vsdy DESC NULLS LAST, recno) AS rn
  FROM c WHERE v IS NOT NULL),
n AS (
  SELECT usubjid, v AS value,
         CASE WHEN vstestcd = 'OXYSAT' THEN 'vs_oxysat_' || CASE WHEN vso2src IS NULL THEN 'na'
                                                              WHEN vso2src = '' THEN 'unknown'
                                                              ELSE replace(lower(vso2src), ' ', '_') END
              ELSE 'vs_' || lower(vstestcd) END AS variable
  FROM k WHERE rn = 1)
SELECT usubjid, variable, value FROM n
UNION ALL
SELECT usubjid, 'vs_oxysat' AS variable, value FROM n
WHERE variable IN ('vs_oxysat_oxygen_therapy', 'vs_oxysat_room_air', 'vs_oxysat_unknown')
"""

# Reference SQL (DuckDB): result texts that are not plain numbers.
QUARANTINE_UNPARSEABLE_RESULTS_SQL = f"""
SELECT DISTINCT 'vital_signs' AS table_name, recno, usubjid, vstestcd AS test, vsstresn AS raw_result
FROM vital_signs
WHERE vsstresn IS NOT NULL AND trim(vsstresn) <> '' AND NOT regexp_matches(vsstresn, {_PLAIN_SQL})
UNION ALL
SELECT DISTINCT 'lab_results', recno, usubjid, lbtestcd, lborres
FROM lab_results
WHERE lborres IS NOT NULL AND trim(lborres) <> '' AND NOT regexp_matches(lborres, {_PLAIN_SQL})
"""
