"""Structured Streaming jobs over arriving domain records.

Every job reads Parquet files as they land (declared schema, no inference),
keeps its progress and state in a checkpoint folder, and writes each
micro-batch with ``foreachBatch`` into a folder named after the batch id in
overwrite mode. A batch replayed after a failure therefore rewrites the same
folder with the same rows (its offsets and input state come from the
checkpoint), which makes the output exactly-once across restarts.

Stateful results (ICU status, weekly counts) are written as upserts: each
batch writes the rows whose state changed, and the current table is the
latest written row per key (``current_state``). No watermark is used, so a
record is never dropped for arriving late.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions.dates import admission_date, epi_week_label
from wardline.functions.text import yes_no
from wardline.operators.ranking import top_row
from wardline.plans.encounters import ICU_FIELDS
from wardline.plans.vocabulary import ICU_CODE
from wardline.sources.schemas import DOMAIN_SCHEMAS

BATCH_COLUMN = "batch_id"
# Version of the sink layouts below; part of the job folders.
LAYOUT_VERSION = "v2"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and writes its outputs."""

    checkpoint: str
    output: str

    def sink(self, name: str) -> str:
        """Folder of the named output."""
        return f"{self.output.rstrip('/')}/{name}"


def read_stream(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` landing in ``folder``."""
    reader = spark.readStream.schema(DOMAIN_SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def source_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder to watch and file-name filter for a table given as a folder or a file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def _write_batch(df: DataFrame, path: str, batch_id: int, *folders: str) -> None:
    df.write.mode("overwrite").partitionBy(*folders).parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def _run(query_writer, paths: StreamPaths, handler, output_mode: str) -> None:
    q = (query_writer.writeStream.outputMode(output_mode)
         .option("checkpointLocation", paths.checkpoint)
         .foreachBatch(handler).trigger(availableNow=True).start())
    q.awaitTermination()


def read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches written to a sink (empty when nothing was written yet)."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], full)


def current_state(updates: DataFrame, keys: list[str]) -> DataFrame:
    """Latest written row per key among upsert batches."""
    cols = [c for c in updates.columns if c not in keys and c != BATCH_COLUMN]
    return top_row(updates, keys, [F.col(BATCH_COLUMN)], cols, largest=True)


# ---- symptom records -----------------------------------------------------------------

RECORD_COLUMNS = ["recno", "usubjid", "sacat", "saterm", "occurred", "extracted_at"]
QUARANTINE_COLUMNS = ["recno", "usubjid", "sacat", "saterm", "saoccur", "extracted_at"]
ANSWER_SCHEMA = T.StructType([
    T.StructField("recno", T.LongType()), T.StructField("usubjid", T.StringType()),
    T.StructField("sacat", T.StringType()), T.StructField("saterm", T.StringType()),
    T.StructField("saoccur", T.StringType()), T.StructField("extracted_at", T.TimestampType()),
    T.StructField("occurred", T.BooleanType()), T.StructField("readable", T.BooleanType()),
])


def stage_symptom_records(stream: DataFrame, paths: StreamPaths) -> None:
    """Decode answers, quarantine undecodable ones, write each record once.

    Records are deduplicated on ``recno`` across batches (state keeps only
    the seen record numbers). One write puts decodable answers and the rest in
    folders of their own (``readable=true`` and ``readable=false``).
    """
    rows = (stream.dropDuplicates(["recno"])
            .select(*QUARANTINE_COLUMNS, yes_no("saoccur").alias("occurred"))
            .withColumn("readable", F.col("occurred").isNotNull()))
    sink = paths.sink("answers")
    _run(rows, paths, lambda batch, bid: _write_batch(batch, sink, bid, "readable"), "append")


def staged_symptom_records(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """All decodable symptom records written so far."""
    return read_sink(spark, paths.sink("answers"), ANSWER_SCHEMA).where("readable").select(*RECORD_COLUMNS)


def quarantined_symptom_records(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """All undecodable symptom records written so far."""
    return read_sink(spark, paths.sink("answers"), ANSWER_SCHEMA).where("not readable").select(*QUARANTINE_COLUMNS)


# ---- ICU status ----------------------------------------------------------------------

ICU_SCHEMA = T.StructType([
    T.StructField("usubjid", T.StringType()), T.StructField("ever_icu", T.BooleanType()),
    T.StructField("hody", T.IntegerType()), T.StructField("hostdy", T.IntegerType()),
    T.StructField("hoendy", T.IntegerType()), T.StructField("hodur", T.StringType()),
    T.StructField("hocdstdy", T.IntegerType()),
])


def maintain_icu_status(stream: DataFrame, paths: StreamPaths) -> None:
    """Per-subject latest ICU answer, kept as streaming aggregate state.

    The state per subject is one struct (the best record so far by study
    day, then earliest record number), so it stays bounded however many
    records a subject has; each batch upserts the subjects it changed.
    """
    rows = (stream.filter(F.col("hodecod") == ICU_CODE)
            .withColumn("ever_icu", yes_no("hooccur"))
            .filter(F.col("ever_icu").isNotNull()))
    d = F.col("hody")
    best = F.max(F.struct(d.isNotNull().alias("_o0"), d.alias("_o1"), (-F.col("recno")).alias("_o2"),
                          F.col("ever_icu"), *[F.col(c) for c in ICU_FIELDS])).alias("_best")
    state = rows.groupBy("usubjid").agg(best).select(
        "usubjid", *[F.col("_best")[c].alias(c) for c in ["ever_icu", *ICU_FIELDS]])
    sink = paths.sink("updates")
    _run(state, paths, lambda batch, bid: _write_batch(batch, sink, bid), "update")


def icu_status(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Current ICU status per subject: the latest upsert per subject."""
    updates = read_sink(spark, paths.sink("updates"), ICU_SCHEMA)
    return current_state(updates, ["usubjid"]).select(*ICU_SCHEMA.fieldNames())


# ---- weekly admissions -------------------------------------------------------------------

WEEKLY_SCHEMA = T.StructType([
    T.StructField("year_epiweek", T.StringType()), T.StructField("n_subjects", T.LongType()),
])


def count_weekly_admissions(stream: DataFrame, paths: StreamPaths) -> None:
    """Running distinct subjects per epidemiological week of admission.

    (week, subject) pairs are deduplicated in state, then counted per week;
    each batch upserts the weeks whose count changed.
    """
    weeks = (stream.select("usubjid", admission_date("rfstdtc").alias("_d"))
             .filter(F.col("_d").isNotNull())
             .select(epi_week_label("_d").alias("year_epiweek"), "usubjid")
             .dropDuplicates(["year_epiweek", "usubjid"])
             .groupBy("year_epiweek").agg(F.count(F.lit(1)).alias("n_subjects")))
    sink = paths.sink("updates")
    _run(weeks, paths, lambda batch, bid: _write_batch(batch, sink, bid), "update")


def weekly_admissions(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Current distinct-subject count per week: the latest upsert per week."""
    updates = read_sink(spark, paths.sink("updates"), WEEKLY_SCHEMA)
    return current_state(updates, ["year_epiweek"]).select(*WEEKLY_SCHEMA.fieldNames())


# ---- overdue outcomes ----------------------------------------------------------------------

OUTCOME_DAYS = 30
OUTCOME_STATE_SCHEMA = T.StructType([
    T.StructField("usubjid", T.StringType()), T.StructField("admit_date", T.DateType()),
    T.StructField("outcome_at", T.TimestampType()),
])


def follow_outcomes(demographics: DataFrame, dispositions: DataFrame, paths: StreamPaths) -> None:
    """Per subject, the earliest admission date and the export time of its earliest outcome.

    Both streams feed one aggregate, whose state is two values per subject. Minima
    do not depend on the order in which records arrive, so an admission may
    follow its outcome by any time; a join of the streams would have to drop late records.
    """
    admitted = demographics.select("usubjid", admission_date("rfstdtc").alias("admit_date"),
                                   F.lit(None).cast("timestamp").alias("outcome_at"))
    ended = dispositions.where(F.col("dsterm") != "").select(
        "usubjid", F.lit(None).cast("date").alias("admit_date"), F.col("extracted_at").alias("outcome_at"))
    state = admitted.unionByName(ended).groupBy("usubjid").agg(
        F.min("admit_date").alias("admit_date"), F.min("outcome_at").alias("outcome_at"))
    sink = paths.sink("updates")
    _run(state, paths, lambda batch, bid: _write_batch(batch, sink, bid), "update")


def overdue_outcomes(spark: SparkSession, paths: StreamPaths, as_of: str, days: int = OUTCOME_DAYS) -> DataFrame:
    """Subjects without an outcome ``days`` days after admission, as known from the records read so far.

    An outcome exported before midnight UTC of the due date withdraws the alert,
    however late it is read; a later one resolves it (``resolved_at``). Subjects due after
    ``as_of`` are not listed yet.
    """
    updates = read_sink(spark, paths.sink("updates"), OUTCOME_STATE_SCHEMA)
    # Later minima are never greater, so the smallest value written is the current one.
    state = updates.groupBy("usubjid").agg(F.min("admit_date").alias("admit_date"),
                                           F.min("outcome_at").alias("resolved_at"))
    due = state.withColumn("due_date", F.date_add("admit_date", days)).where(F.col("due_date") <= F.lit(as_of).cast("date"))
    midnight = F.to_timestamp(F.concat(F.col("due_date").cast("string"), F.lit("T00:00:00Z")))
    in_time = F.coalesce(F.col("resolved_at") < midnight, F.lit(False))
    return due.where(~in_time).select("usubjid", "admit_date", "due_date", "resolved_at")


# Reference SQL (DuckDB): alerts as of 10 January 2023, from all records at once.
OVERDUE_OUTCOME_ALERTS_SQL = """
WITH admitted AS (
  SELECT usubjid, min(try_cast(left(rfstdtc, 10) AS DATE)) AS admit_date
  FROM demographics WHERE regexp_full_match(left(rfstdtc, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') GROUP BY usubjid),
ended AS (
  SELECT usubjid, min(extracted_at) AS resolved_at FROM dispositions WHERE dsterm <> '' GROUP BY usubjid)
SELECT usubjid, admit_date, admit_date + 30 AS due_date, resolved_at
FROM admitted LEFT JOIN ended USING (usubjid)
WHERE admit_date + 30 <= DATE '2023-01-10'
  AND (resolved_at IS NULL OR epoch(resolved_at) >= epoch(CAST(admit_date + 30 AS TIMESTAMP)))
"""
