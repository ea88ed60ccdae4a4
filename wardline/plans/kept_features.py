"""One feature table of all patients, kept up to date from data pull to data pull.

The table is a series of refreshes, each published as a version of its own. A
refresh holds every feature of the patients in whom anything differs from the
table so far, and one row without a variable for each patient who is gone. The data of
all other patients stays where it is. A patient's current features are those
of the latest refresh that holds the patient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.session import path_exists
from wardline.sources.tables import write_stage

FEATURE_SCHEMA = "usubjid string, variable string, number double, text string, changed_on date, refresh long"
FEATURE_COLUMNS = ["usubjid", "variable", "number", "text", "changed_on"]


def _refreshes(spark: SparkSession, path: str) -> list[str]:
    """Folders of all complete refreshes, one per data pull."""
    if not path_exists(spark, f"{path}/written"):
        return []
    return [f"{path}/{r[0]}" for r in spark.read.schema("version string").parquet(f"{path}/written").collect()]


def kept_features(spark: SparkSession, path: str) -> DataFrame:
    """The current feature table below ``path``; empty if nothing was kept yet."""
    folders = _refreshes(spark, path)
    if not folders:
        return spark.createDataFrame([], FEATURE_SCHEMA).select(*FEATURE_COLUMNS)
    rows = spark.read.schema(FEATURE_SCHEMA).parquet(*folders)
    latest = F.max("refresh").over(Window.partitionBy("usubjid"))
    current = rows.withColumn("_latest", latest).where(F.col("refresh") == F.col("_latest"))
    return current.where(F.col("variable").isNotNull()).select(*FEATURE_COLUMNS)


def refresh_features(features: DataFrame, path: str, pull_date: str) -> DataFrame:
    """Bring the table below ``path`` to the features of a pull and return it.

    ``features`` has one row per patient and variable (``usubjid``, ``variable``,
    ``number``, ``text``). ``changed_on`` is the date of the pull that brought the value
    which every later pull repeated. Nothing is written for patients whose features are
    all as before, so a pull applied again changes nothing. Pulls come in order of
    date, from one writer at a time.
    """
    spark = features.sparkSession
    value = F.struct("number", "text", "changed_on")
    new = features.withColumn("changed_on", F.lit(pull_date).cast("date")).select(
        "usubjid", "variable", value.alias("new"), F.lit(None).cast("struct<number:double,text:string,changed_on:date>").alias("old"))
    old = kept_features(spark, path).select(
        "usubjid", "variable", F.lit(None).cast("struct<number:double,text:string,changed_on:date>").alias("new"), value.alias("old"))
    # Partitioned by patient once, for both the comparison of values and the look at the whole patient.
    pairs = new.unionByName(old).repartition("usubjid").groupBy("usubjid", "variable").agg(
        F.max("new").alias("new"), F.max("old").alias("old"))
    same = (F.col("new").isNotNull() & F.col("old").isNotNull() & F.col("new.number").eqNullSafe(F.col("old.number"))
            & F.col("new.text").eqNullSafe(F.col("old.text")))
    patient = Window.partitionBy("usubjid")
    judged = pairs.select("usubjid", "variable", "new", F.when(same, F.col("old.changed_on")).otherwise(
        F.col("new.changed_on")).alias("changed_on"), F.max(~same).over(patient).alias("differs"),
        F.max(F.col("new").isNotNull()).over(patient).alias("present"),
        F.min("variable").over(patient).alias("first_variable"))
    changed = judged.where(F.col("differs") & (F.col("new").isNotNull() | ~F.col("present") & (F.col("variable") == F.col("first_variable"))))
    rows = changed.select("usubjid", F.when(F.col("present"), F.col("variable")).alias("variable"), "new.number", "new.text",
                          "changed_on", F.lit(len(_refreshes(spark, path))).cast("long").alias("refresh"))
    write_stage(rows, path)
    return kept_features(spark, path)
