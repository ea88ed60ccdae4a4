"""Country lookup and the demographic spine of the patient table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.text import slug_ethnicity
from wardline.operators.cleaning import age_in_years
from wardline.operators.joins import enrich_country
from wardline.operators.ranking import drop_repeated_subjects

LAOS_ISO_NAME = "Lao People's Democratic Republic"
LAOS_SHORT_NAME = "Lao PDR"
AGGREGATE_REGION = "Aggregates"


def country_lookup(iso: DataFrame, income: DataFrame) -> DataFrame:
    """Display name, income group and region per ISO alpha-3 code.

    The name is the ISO common name when present, ``Lao PDR`` for Laos, else
    the official name. Income rows for aggregate regions are left out.
    """
    inc = (income.filter(F.col("region") != AGGREGATE_REGION)
           .select(F.col("iso3c").alias("_code"), "income", "region"))
    name = (F.when(F.col("common_name").isNotNull(), F.col("common_name"))
            .when(F.col("name") == LAOS_ISO_NAME, F.lit(LAOS_SHORT_NAME))
            .otherwise(F.col("name")))
    joined = iso.join(inc, F.col("alpha_3") == F.col("_code"), "left")
    return joined.select("alpha_3", name.alias("country"), "income", "region")


def demographics_block(dm: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per subject recorded exactly once in demographics.

    Admission date as recorded, age in years, decoded sex, slugged
    ethnicity, and country name with income group and region.
    """
    once = drop_repeated_subjects(dm.select("usubjid", "studyid", "rfstdtc", "age", "ageu",
                                            "sex", "ethnic", "country"))
    sex = F.when(F.col("sex") == "M", F.lit("Male")).when(F.col("sex") == "F", F.lit("Female"))
    base = once.select(
        "usubjid", "studyid", F.col("rfstdtc").alias("date_admit"),
        age_in_years("age", "ageu").alias("age"), sex.alias("sex"),
        slug_ethnicity("ethnic").alias("ethnic"), "country")
    return enrich_country(base, lookup)


# Reference SQL (DuckDB): the country lookup.
COUNTRY_LOOKUP_SQL = """
SELECT i.alpha_3,
       CASE WHEN i.common_name IS NOT NULL THEN i.common_name
            WHEN i.name = 'Lao People''s Democratic Republic' THEN 'Lao PDR'
            ELSE i.name END AS country,
       c.income, c.region
FROM iso_countries i
LEFT JOIN (SELECT * FROM country_income WHERE region <> 'Aggregates') c ON c.iso3c = i.alpha_3
"""

# Reference SQL (DuckDB): subjects recorded once, with their admission-week label.
ADMISSION_EPI_WEEKS_SQL = """
WITH once AS (
  SELECT usubjid,
         CASE WHEN regexp_matches(substr(rfstdtc, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN TRY_CAST(substr(rfstdtc, 1, 10) AS DATE) END AS d
  FROM demographics
  WHERE usubjid IN (SELECT usubjid FROM demographics GROUP BY usubjid HAVING count(*) = 1)),
w AS (
  SELECT usubjid, d,
         CAST((dayofyear(d + CAST(3 - dayofweek(d) AS INTEGER)) - 1) // 7 + 1 AS INTEGER) AS wk,
         CAST(CASE WHEN d BETWEEN DATE '2019-12-29' AND DATE '2019-12-31' THEN 2020
                   ELSE year(d) END AS INTEGER) AS yr
  FROM once)
SELECT usubjid, yr AS year_admit, wk AS epiweek_admit,
       CAST(yr AS VARCHAR) || '-' || CAST(wk AS VARCHAR) AS year_epiweek_admit
FROM w
"""

_AGE_YEARS_SQL = ("CASE ageu WHEN 'YEARS' THEN age WHEN 'MONTHS' THEN age / 12 "
                  "WHEN 'DAYS' THEN age / 365.25 END")
_ETHNIC_SLUG_SQL = (
    "replace(replace(regexp_replace(replace(replace(regexp_replace(lower(strip_accents(ethnic)), "
    "'\\s*\\([^)]*\\)', '', 'g'), ' - ', '_'), '-', '_'), '/| / ', '_', 'g'), ' ', '_'), ',', '_')")

# Reference SQL (DuckDB): one demographic row per subject recorded once.
DEMOGRAPHICS_BLOCK_SQL = f"""
WITH once AS (
  SELECT * FROM demographics
  WHERE usubjid IN (SELECT usubjid FROM demographics GROUP BY usubjid HAVING count(*) = 1)),
lk AS ({COUNTRY_LOOKUP_SQL}),
d AS (
  SELECT usubjid, studyid, rfstdtc AS date_admit,
         CASE WHEN {_AGE_YEARS_SQL} >= 0 THEN {_AGE_YEARS_SQL} END AS age,
         CASE sex WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END AS sex,
         {_ETHNIC_SLUG_SQL} AS eslug, country AS code
  FROM once)
SELECT usubjid, studyid, date_admit, age, sex,
       CASE WHEN eslug IN ('n_a', 'na', '') THEN NULL ELSE eslug END AS ethnic,
       lk.country, lk.income, lk.region
FROM d LEFT JOIN lk ON lk.alpha_3 = d.code
"""

# The spine with capped age, ten-year band, admission date and week label.
SPINE_SQL = f"""
SELECT b.*, CASE WHEN b.age <= 120 THEN b.age END AS capped_age,
       CASE WHEN regexp_matches(substr(b.date_admit, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
            THEN TRY_CAST(substr(b.date_admit, 1, 10) AS DATE) END AS admit_date
FROM ({DEMOGRAPHICS_BLOCK_SQL}) b
"""

_WEEK_SQL = ("CAST(CASE WHEN admit_date BETWEEN DATE '2019-12-29' AND DATE '2019-12-31' THEN 2020 "
             "ELSE year(admit_date) END AS VARCHAR) || '-' || "
             "CAST((dayofyear(admit_date + CAST(3 - dayofweek(admit_date) AS INTEGER)) - 1) // 7 + 1 "
             "AS VARCHAR)")
_BAND10_SQL = ("CASE WHEN capped_age >= 90 AND capped_age < 120 THEN '90+' "
               "WHEN capped_age >= 0 AND capped_age < 90 THEN "
               "CAST(CAST(floor(capped_age / 10) * 10 AS INTEGER) AS VARCHAR) || '-' || "
               "CAST(CAST(floor(capped_age / 10) * 10 + 9 AS INTEGER) AS VARCHAR) END")

# Reference SQL (DuckDB): capped age, five- and ten-year bands and bounds.
ADMISSION_AGE_BANDS_SQL = f"""
WITH s AS ({SPINE_SQL})
SELECT usubjid, capped_age AS age,
       CASE WHEN capped_age >= 100 AND capped_age < 120 THEN '[100,120)'
            WHEN capped_age >= 0 AND capped_age < 100 THEN
                 '[' || CAST(CAST(floor(capped_age / 5) * 5 AS INTEGER) AS VARCHAR) || ',' ||
                 CAST(CAST(floor(capped_age / 5) * 5 + 5 AS INTEGER) AS VARCHAR) || ')' END AS agegp5,
       {_BAND10_SQL} AS slider_agegp10,
       CASE WHEN capped_age >= 90 AND capped_age < 120 THEN 90
            WHEN capped_age >= 0 AND capped_age < 90 THEN CAST(floor(capped_age / 10) * 10 AS INTEGER)
            END AS lower_age_bound,
       CASE WHEN capped_age >= 90 AND capped_age < 120 THEN 119
            WHEN capped_age >= 0 AND capped_age < 90 THEN CAST(floor(capped_age / 10) * 10 + 9 AS INTEGER)
            END AS upper_age_bound
FROM s
"""

# Reference SQL (DuckDB): admission date, calendar year, month and month-year label.
ADMISSION_CALENDAR_FIELDS_SQL = f"""
WITH s AS ({SPINE_SQL})
SELECT usubjid, admit_date, year(admit_date) AS calendar_year_admit,
       month(admit_date) AS calendar_month_admit, strftime(admit_date, '%m-%Y') AS slider_monthyear
FROM s
"""

# Reference SQL (DuckDB): embargo flag of each admission date.
EMBARGO_FLAGS_SQL = f"""
WITH s AS ({SPINE_SQL})
SELECT usubjid, admit_date, admit_date > DATE '2022-12-27' AS embargo_length FROM s
"""

# Reference SQL (DuckDB): admitted subjects per week label and country.
WEEKLY_ADMISSIONS_BY_COUNTRY_SQL = f"""
WITH s AS ({SPINE_SQL})
SELECT {_WEEK_SQL} AS year_epiweek, country, count(*) AS n_subjects
FROM s WHERE admit_date IS NOT NULL GROUP BY 1, 2
"""

# Reference SQL (DuckDB): share of subjects ever in intensive care per income group.
ICU_RATE_BY_INCOME_GROUP_SQL = f"""
WITH s AS ({SPINE_SQL}),
icu AS (
  SELECT usubjid, ever_icu FROM (
    SELECT usubjid, CASE hooccur WHEN 'Y' THEN true WHEN 'N' THEN false END AS ever_icu,
           row_number() OVER (PARTITION BY usubjid ORDER BY hody DESC NULLS LAST, recno) AS rn
    FROM encounters
    WHERE hodecod = 'INTENSIVE CARE UNIT' AND hooccur IN ('Y', 'N')) WHERE rn = 1)
SELECT income, count(*) AS n_subjects, count(*) FILTER (WHERE ever_icu) AS n_icu,
       count(*) FILTER (WHERE NOT ever_icu) AS n_no_icu,
       count(*) FILTER (WHERE ever_icu) / count(*) AS icu_share
FROM s LEFT JOIN icu USING (usubjid) GROUP BY income
"""

_CLINICAL_TABLES = ("microbiology", "pregnancy", "vital_signs", "lab_results", "dispositions",
                    "encounters", "symptom_history", "interventions")

# Reference SQL (DuckDB): per study and table, spine subjects with any record.
COMPLETENESS_BY_STUDY_SQL = (
    f"WITH s AS (SELECT usubjid, substr(usubjid, 1, 7) AS study FROM ({DEMOGRAPHICS_BLOCK_SQL}))\n"
    + "\nUNION ALL\n".join(
        f"SELECT s.study, '{t}' AS table_name, count(*) AS n_subjects, count(p.usubjid) AS n_covered, "
        f"count(p.usubjid) / count(*) AS coverage FROM s "
        f"LEFT JOIN (SELECT DISTINCT usubjid FROM {t}) p USING (usubjid) GROUP BY s.study"
        for t in _CLINICAL_TABLES))

# Reference SQL (DuckDB): spine subjects without any record in a core table.
SUBJECTS_MISSING_DOMAINS_SQL = f"""
WITH s AS (SELECT usubjid FROM ({DEMOGRAPHICS_BLOCK_SQL}))
SELECT usubjid, 'vital_signs' AS table_name FROM s
WHERE usubjid NOT IN (SELECT usubjid FROM vital_signs)
UNION ALL SELECT usubjid, 'lab_results' FROM s WHERE usubjid NOT IN (SELECT usubjid FROM lab_results)
UNION ALL SELECT usubjid, 'symptom_history' FROM s
WHERE usubjid NOT IN (SELECT usubjid FROM symptom_history)
UNION ALL SELECT usubjid, 'interventions' FROM s
WHERE usubjid NOT IN (SELECT usubjid FROM interventions)
"""

# Reference SQL (DuckDB): records exported more than 90 days after admission, per table.
LATE_ARRIVALS_BY_DOMAIN_SQL = f"""
WITH s AS (SELECT usubjid, admit_date FROM ({SPINE_SQL}) WHERE admit_date IS NOT NULL),
r AS (
  SELECT 'microbiology' AS table_name, usubjid, extracted_at FROM microbiology UNION ALL
  SELECT 'pregnancy', usubjid, extracted_at FROM pregnancy UNION ALL
  SELECT 'vital_signs', usubjid, extracted_at FROM vital_signs UNION ALL
  SELECT 'lab_results', usubjid, extracted_at FROM lab_results UNION ALL
  SELECT 'dispositions', usubjid, extracted_at FROM dispositions UNION ALL
  SELECT 'encounters', usubjid, extracted_at FROM encounters UNION ALL
  SELECT 'symptom_history', usubjid, extracted_at FROM symptom_history UNION ALL
  SELECT 'interventions', usubjid, extracted_at FROM interventions),
t(table_name) AS (VALUES ('microbiology'), ('pregnancy'), ('vital_signs'), ('lab_results'),
                         ('dispositions'), ('encounters'), ('symptom_history'), ('interventions')),
c AS (
  SELECT r.table_name, count(*) AS rows_checked,
         count(*) FILTER (WHERE epoch_us(r.extracted_at) >
                          (CAST(s.admit_date - DATE '1970-01-01' AS BIGINT) + 90) * 86400000000)
             AS late_rows
  FROM r JOIN s USING (usubjid) GROUP BY r.table_name)
SELECT t.table_name, coalesce(c.rows_checked, 0) AS rows_checked,
       coalesce(c.late_rows, 0) AS late_rows
FROM t LEFT JOIN c USING (table_name)
"""
