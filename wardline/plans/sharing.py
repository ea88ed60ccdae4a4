"""Tables that leave the project: counts for the dashboard's filters, and a patient-level extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.derive import calendar_columns

FILTERS = ("slider_agegp10", "slider_country", "slider_sex", "slider_icu_ever", "slider_symptomatic",
           "slider_monthyear")

# Outcomes that name nobody; any other is free text.
SHARED_OUTCOMES = ("death", "discharge", "transferred", "ongoing care", "unknown outcome")
LEAST_ALIKE = 5


def dashboard_filter_counts(spine: DataFrame, icu: DataFrame, symptomatic: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Patients, deaths and discharges for each choice of set filters and each combination of their values.

    Patients are counted once per combination of all filters; the 64 choices add these counts up.
    """
    patients = (spine.join(icu.select("usubjid", F.col("ever_icu").alias("slider_icu_ever")), "usubjid", "left")
                .join(symptomatic.select("usubjid", F.col("symptomatic").alias("slider_symptomatic")), "usubjid", "left")
                .join(outcomes.select("usubjid", "outcome"), "usubjid", "left")
                .withColumns({"slider_country": F.col("country"), "slider_sex": F.col("sex"),
                              "slider_monthyear": calendar_columns("admit_date")["slider_monthyear"]}))
    cells = patients.groupBy(*FILTERS).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome") == "death").alias("deaths"),
        F.count_if(F.col("outcome") == "discharge").alias("discharged"))
    chosen = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in FILTERS])
    return cells.cube(*FILTERS).agg(
        chosen.alias("filters"), F.sum("n").alias("n_subjects"), F.sum("deaths").alias("n_deaths"),
        F.sum("discharged").alias("n_discharged")).select("filters", *FILTERS, "n_subjects", "n_deaths", "n_discharged")


def shareable_patient_extract(spine: DataFrame, embargo: DataFrame, icu: DataFrame, outcomes: DataFrame,
                              least_alike: int = LEAST_ALIKE) -> DataFrame:
    """Patients without identifiers, each described like at least ``least_alike`` others or withheld.

    Level 1 tells month of admission and country, level 2 only year and region, level 3
    only the year; a patient is released at the first level that is safe. Levels are decided on
    counts of equally described patients, of which there are far fewer than patients.
    """
    month = calendar_columns("admit_date")["slider_monthyear"]
    patients = spine.join(embargo.where(~F.col("embargo_length")).select("usubjid"), "usubjid", "left_semi").select(
        "usubjid", "slider_agegp10", "sex", "country", "region", month.alias("month"),
        F.year("admit_date").cast("string").alias("year"))
    fields = ["slider_agegp10", "sex", "country", "region", "month", "year"]
    cells = patients.groupBy(*fields).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "level", F.when(F.col("n") >= least_alike, 1))
    for level, shown in ((2, ["slider_agegp10", "sex", "region", "year"]), (3, ["slider_agegp10", "sex", "year"])):
        left = F.sum(F.when(F.col("level").isNull(), F.col("n"))).over(Window.partitionBy(*shown))
        cells = cells.withColumn("alike", left).withColumn(
            "level", F.coalesce("level", F.when(F.col("alike") >= least_alike, level)))
    safe = cells.where(F.col("level").isNotNull()).select("level", *[F.col(c).alias(f"_{c}") for c in fields])
    same = F.lit(True)
    for c in fields:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    released = (patients.join(safe, same).join(icu.select("usubjid", "ever_icu"), "usubjid", "left")
                .join(outcomes.select("usubjid", "outcome"), "usubjid", "left"))
    return released.select(
        "level", "slider_agegp10", "sex", F.when(F.col("level") == 1, F.col("country")).alias("country"),
        F.when(F.col("level") < 3, F.col("region")).alias("region"),
        F.when(F.col("level") == 1, F.col("month")).otherwise(F.col("year")).alias("admitted"), "ever_icu",
        F.when(F.col("outcome").isin(*SHARED_OUTCOMES), F.col("outcome")).alias("outcome"))
