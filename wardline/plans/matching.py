"""Comparable controls for intensive-care patients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import materialise

MOST_YEARS, MOST_DAYS = 5, 30
# Differences in age that are settled together. Only cases left over go on to wider ones.
AGE_STEPS = ((0, 0), (1, MOST_YEARS))
PAIR = "usubjid string, control_usubjid string, age_gap int, day_gap int"


def candidate_pairs(cases: DataFrame, controls: DataFrame, least_years: int, most_years: int) -> DataFrame:
    """Pairs of equal sex and country that are close in age and admission date, with their place in the order."""
    others = controls.select(F.col("usubjid").alias("control_usubjid"), "sex", "country",
                             F.col("years").alias("_years"), F.col("admit_date").alias("_date"))
    pairs = cases.join(others, ["sex", "country"]).select(
        F.abs(F.col("years") - F.col("_years")).cast("int").alias("age_gap"),
        F.abs(F.datediff("admit_date", "_date")).cast("int").alias("day_gap"), "usubjid", "control_usubjid")
    return pairs.where(F.col("age_gap").between(least_years, most_years) & (F.col("day_gap") <= MOST_DAYS)).select(
        F.struct("*").alias("pair"))


def match_controls(cases: DataFrame, controls: DataFrame) -> DataFrame:
    """Pair cases with controls, closest pairs first, nobody twice.

    Going through all pairs in order would be one long chain. But a pair that is the
    first one left for its case and for its control holds whatever happens to the
    others, so each round takes all such pairs at once and drops what they rule out.
    """
    spark = cases.sparkSession
    found = spark.createDataFrame([], PAIR)
    for step in AGE_STEPS:
        pairs = materialise(candidate_pairs(cases, controls, *step), "pairs")
        while True:
            first = lambda who: pairs.groupBy(f"pair.{who}").agg(F.min("pair").alias("pair")).select("pair")
            held = materialise(first("usubjid").intersect(first("control_usubjid")).select("pair.*"), "held")
            if held.isEmpty():
                break
            found = found.unionByName(held)
            pairs = materialise(
                pairs.select("pair", "pair.*")
                .join(held.select("usubjid"), "usubjid", "left_anti")
                .join(held.select("control_usubjid"), "control_usubjid", "left_anti").select("pair"), "pairs")
        cases = cases.join(found.select("usubjid"), "usubjid", "left_anti")
        controls = controls.join(found.select(F.col("control_usubjid").alias("usubjid")), "usubjid", "left_anti")
    return found


def matched_icu_controls(spine: DataFrame, icu: DataFrame) -> DataFrame:
    """One patient without intensive care for each patient with it, null where none is comparable."""
    known = spine.where(F.col("sex").isNotNull() & F.col("country").isNotNull() & F.col("age").isNotNull()
                        & F.col("admit_date").isNotNull())
    people = materialise(known.join(icu.select("usubjid", "ever_icu"), "usubjid", "left").select(
        "usubjid", "sex", "country", "admit_date", F.floor("age").alias("years"),
        F.coalesce("ever_icu", F.lit(False)).alias("case")), "people")
    cases, controls = people.where("case"), people.where("not case")
    return cases.select("usubjid").join(match_controls(cases, controls), "usubjid", "left").select(
        "usubjid", "control_usubjid", "age_gap", "day_gap")
