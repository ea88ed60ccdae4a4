"""Laboratory values around the start of a treatment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.text import to_number
from wardline.operators.cleaning import null_out_of_range, rescale_units
from wardline.plans.vocabulary import LAB_LIMITS, LAB_RESCALED, LAB_TESTS


def daily_lab_values(lb: DataFrame) -> DataFrame:
    """First and last plausible value of each subject, laboratory variable and day, by record number."""
    tests = lb.where(F.col("lbtestcd").isin(*LAB_TESTS) & F.col("lbdy").isNotNull())
    read = null_out_of_range(rescale_units(tests.withColumn("value", to_number("lborres")), "lbtestcd", "value",
                                           LAB_RESCALED), "lbtestcd", "value", LAB_LIMITS)
    return (read.where(F.col("value").isNotNull())
            .groupBy("usubjid", F.concat(F.lit("lab_"), F.lower("lbtestcd")).alias("variable"),
                     F.col("lbdy").alias("day"))
            .agg(F.min_by("value", "recno").alias("first_value"), F.max_by("value", "recno").alias("last_value")))


def labs_around_treatment_start(episodes: DataFrame, lb: DataFrame) -> DataFrame:
    """Last laboratory value up to, and first value after, the start day of each treatment episode.

    One row per episode and variable for which the subject has any value. Starts and
    values are merged by day, and values are carried along in both
    directions, so no start is paired with all values of its subject. A window holds one
    row per day with a value and one per day with a start.
    """
    values = daily_lab_values(lb)
    starts = (episodes.select("usubjid", F.col("start_day").alias("day")).distinct()
              .join(values.select("usubjid", "variable").distinct(), "usubjid"))
    found = lambda value: F.struct("day", F.col(value).alias("value"))
    merged = (values.select("usubjid", "variable", "day", F.lit(0).alias("start"), found("last_value").alias("before"),
                            found("first_value").alias("after"))
              .unionByName(starts.select("usubjid", "variable", "day", F.lit(1).alias("start")),
                           allowMissingColumns=True))
    by_subject = Window.partitionBy("usubjid", "variable")
    # On one day values come before starts in either reading, so they count as before.
    carried = merged.withColumns({
        "before": F.last("before", ignorenulls=True).over(by_subject.orderBy("day", "start")),
        "after": F.last("after", ignorenulls=True).over(by_subject.orderBy(F.desc("day"), F.desc("start")))})
    around = carried.where("start = 1").select(
        "usubjid", F.col("day").alias("start_day"), "variable",
        F.col("before.day").alias("day_before"), F.col("before.value").alias("value_before"),
        F.col("after.day").alias("day_after"), F.col("after.value").alias("value_after"))
    return episodes.select("usubjid", "treatment", "start_day").join(around, ["usubjid", "start_day"]).select(
        "usubjid", "treatment", "start_day", "variable", "day_before", "value_before", "day_after", "value_after")
