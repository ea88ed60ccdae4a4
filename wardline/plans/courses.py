"""Hospital courses over time: treatment episodes, intensive-care census and competing outcomes.

All of them reduce records to counts per day before a window runs over the
days of a group, so a window never holds more rows than there are days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.plans.vocabulary import OXYGEN_GROUP


def treatment_episodes(treat: DataFrame) -> DataFrame:
    """Continuous episodes per subject and treatment, from records that may overlap or adjoin.

    A record covers its start day to its end day; without an end day, or with
    one before the start, only the start day. Records without a free day
    between them belong to one episode.
    """
    key = ["usubjid", "treatment"]
    end = F.greatest("instdy", "inendy")
    by_start = (treat.where(F.col("inoccur") & F.col("instdy").isNotNull())
                .groupBy(*key, F.col("instdy").alias("start_day"))
                .agg(F.max(end).alias("end_day"), F.count_distinct("recno").alias("n_records")))
    days = Window.partitionBy(*key).orderBy("start_day")
    covered = F.max("end_day").over(days.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start_day").cast("long") > covered.cast("long") + 1, F.lit(True))
    numbered = by_start.withColumn("opens", opens).withColumn("episode", F.count_if("opens").over(days))
    return (numbered.groupBy(*key, "episode")
            .agg(F.min("start_day").alias("start_day"), F.max("end_day").alias("end_day"),
                 F.sum("n_records").alias("n_records"))
            .select(*key, "start_day", "end_day", (F.col("end_day") - F.col("start_day") + 1).alias("n_days"),
                    "n_records"))


def respiratory_support_pathways(episodes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """In which order patients move between kinds of oxygen and ventilatory support, and how it ends.

    Supports that start on one day form one step. A pathway has at most one step per day of the stay.
    """
    steps = (episodes.where(F.col("treatment").isin(*OXYGEN_GROUP)).groupBy("usubjid", "start_day")
             .agg(F.array_join(F.sort_array(F.collect_set("treatment")), "+").alias("step")))
    changed = ~F.col("step").eqNullSafe(F.lag("step").over(Window.partitionBy("usubjid").orderBy("start_day")))
    pathways = (steps.withColumn("changed", changed).where("changed").groupBy("usubjid")
                .agg(F.sort_array(F.collect_list(F.struct("start_day", "step"))).alias("steps"))
                .select("usubjid", F.array_join("steps.step", " > ").alias("pathway")))
    return pathways.join(outcomes.select("usubjid", "outcome"), "usubjid", "left").groupBy("pathway").agg(
        F.count(F.lit(1)).alias("n_subjects"), F.count_if(F.col("outcome") == "death").alias("n_deaths"),
        F.count_if(F.col("outcome") == "discharge").alias("n_discharged"))


def daily_icu_census(spine: DataFrame, icu: DataFrame, pull_date: str) -> DataFrame:
    """Patients in intensive care per country and calendar day, and how many of them started that day.

    Days before the admission or after the pull date are not counted. Stays
    become arrivals and departures per day, whose running sum is the census;
    days without a change are filled in last.
    """
    last_day = F.datediff(F.lit(pull_date).cast("date"), "admit_date") + 1
    stays = (icu.where(F.col("ever_icu") & (F.col("hoendy") >= F.col("hostdy"))).select("usubjid", "hostdy", "hoendy")
             .join(spine.where(F.col("admit_date").isNotNull()).select("usubjid", "country", "admit_date"), "usubjid")
             .select("country", "admit_date", F.greatest("hostdy", F.lit(1)).alias("first"),
                     F.least("hoendy", last_day).alias("last"), (F.col("hostdy") >= 1).cast("int").alias("started"))
             .where(F.col("first") <= F.col("last")))
    on_day = lambda day: F.date_add("admit_date", day)
    changes = stays.select("country", F.inline(F.array(
        F.struct(on_day(F.col("first") - 1).alias("date"), F.lit(1).alias("change"), "started"),
        F.struct(on_day(F.col("last")).alias("date"), F.lit(-1).alias("change"), F.lit(0).alias("started")))))
    daily = changes.groupBy("country", "date").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    days = Window.partitionBy("country").orderBy("date")
    census = (daily.withColumns({"n_in_icu": F.sum("change").over(days), "until": F.lead("date").over(days)})
              .where(F.col("n_in_icu") > 0))
    filled = census.withColumn("day", F.explode(F.sequence("date", F.date_sub("until", 1))))
    return filled.select("country", F.col("day").alias("date"), "n_in_icu",
                         F.when(F.col("day") == F.col("date"), F.col("started")).otherwise(0).alias("n_started"))


def outcome_cumulative_incidence(spine: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Aalen-Johansen estimates of death and discharge by hospital day, per ten-year age band.

    Any other outcome, null included, is censored on its exit day.
    """
    exits = (outcomes.where(F.col("dsstdy").isNotNull()).join(spine.select("usubjid", "slider_agegp10"), "usubjid")
             .groupBy("slider_agegp10", F.col("dsstdy").alias("day"))
             .agg(F.count(F.lit(1)).alias("n_exits"), F.count_if(F.col("outcome") == "death").alias("n_death"),
                  F.count_if(F.col("outcome") == "discharge").alias("n_discharge")))
    band = Window.partitionBy("slider_agegp10")
    so_far = band.orderBy("day")
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
    later = so_far.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = exits.withColumn("n_at_risk", F.sum("n_exits").over(later))
    stays = 1 - (F.col("n_death") + F.col("n_discharge")) / F.col("n_at_risk")
    still_in = at_risk.withColumn("stays", stays).withColumn(
        "still_in", F.coalesce(F.product("stays").over(earlier), F.lit(1.0)))
    incidence = lambda events: F.sum(F.col("still_in") * F.col(events) / F.col("n_at_risk")).over(so_far)
    return still_in.select("slider_agegp10", "day", "n_at_risk", "n_death", "n_discharge",
                           (F.col("n_exits") - F.col("n_death") - F.col("n_discharge")).alias("n_censored"),
                           incidence("n_death").alias("cum_death"), incidence("n_discharge").alias("cum_discharge"))
