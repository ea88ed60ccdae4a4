"""Data-quality reports over the raw domain tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.text import study_of


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _records(tables: Mapping[str, DataFrame], *cols: str) -> DataFrame:
    """The tables' records as one frame tagged with ``table_name``."""
    return _union([df.select(F.lit(name).alias("table_name"), *cols) for name, df in tables.items()])


def _per_table(counts: DataFrame, names: list[str], value_cols: list[str]) -> DataFrame:
    """One row per listed table from a one-row-per-table aggregate, zeros for absent tables.

    The aggregate is pivoted into a single row of conditional sums and
    stacked back, so a table without any counted row still gets its row.
    """
    aggs = []
    for i, _ in enumerate(names):
        for v in value_cols:
            aggs.append(F.coalesce(F.sum(F.when(F.col("table_name") == names[i], F.col(v))),
                                   F.lit(0)).cast("bigint").alias(f"_{v}_{i}"))
    one = counts.agg(*aggs)
    items = ", ".join(f"'{n}', " + ", ".join(f"_{v}_{i}" for v in value_cols)
                      for i, n in enumerate(names))
    return one.selectExpr(f"stack({len(names)}, {items}) as (table_name, {', '.join(value_cols)})")


def late_arrivals_by_domain(admissions: DataFrame, tables: Mapping[str, DataFrame],
                            days: int = 90) -> DataFrame:
    """Per table, rows of dated subjects and those exported over ``days`` after admission.

    ``admissions`` has one row per subject (usubjid, admit_date). The limit is
    a UTC midnight (day ``admit_date + days``), so a record is late exactly
    when its export day is after the limit day, or equal to it and not at
    midnight. Records are therefore first counted per (table, subject,
    export day, at-midnight) with map-side partial aggregation; the join with
    the admissions then sees at most two rows per subject and export day,
    however many records a subject holds.
    """
    micros = F.unix_micros(F.col("extracted_at"))
    day_us = F.lit(86_400_000_000)
    records = _records(tables, "usubjid", "extracted_at").select(
        "table_name", "usubjid", F.floor(micros / day_us).cast("bigint").alias("_day"),
        (F.pmod(micros, day_us) == 0).alias("_midnight"))
    per_day = records.groupBy("table_name", "usubjid", "_day", "_midnight").agg(
        F.count(F.lit(1)).alias("n"))
    dated = admissions.filter(F.col("admit_date").isNotNull()).select(
        "usubjid", (F.unix_date(F.col("admit_date")) + days).cast("bigint").alias("_limit_day"))
    joined = per_day.join(dated, "usubjid", "inner")
    late = (F.col("_day") > F.col("_limit_day")) | (
        (F.col("_day") == F.col("_limit_day")) & ~F.col("_midnight"))
    counts = joined.groupBy("table_name").agg(
        F.sum("n").alias("rows_checked"), F.sum(F.when(late, F.col("n"))).alias("late_rows"))
    return _per_table(counts, list(tables), ["rows_checked", "late_rows"])


def study_enrolment_counts(dm: DataFrame) -> DataFrame:
    """Rows, subjects and repeated subjects per study prefix."""
    per_subject = dm.groupBy(study_of("usubjid").alias("study"), "usubjid").agg(
        F.count(F.lit(1)).alias("n"))
    return per_subject.groupBy("study").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_subjects"),
        F.count_if(F.col("n") > 1).alias("n_repeated"))


def completeness_by_study(spine: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per study and table, the share of spine subjects with at least one record.

    Distinct (table, subject) pairs are formed first (partial aggregation),
    then joined once to the spine.
    """
    names = list(tables)
    subjects = spine.select("usubjid", study_of("usubjid").alias("study"))
    present = _records(tables, "usubjid").distinct()
    covered = present.join(subjects, "usubjid", "inner").groupBy("study").agg(
        *[F.count_if(F.col("table_name") == n).alias(f"_c{i}") for i, n in enumerate(names)])
    sizes = subjects.groupBy("study").agg(F.count(F.lit(1)).alias("n_subjects"))
    per_study = sizes.join(covered, "study", "left")
    stack = ", ".join(f"'{n}', coalesce(_c{i}, 0L)" for i, n in enumerate(names))
    long = per_study.selectExpr("study", "n_subjects",
                                f"stack({len(names)}, {stack}) as (table_name, n_covered)")
    return long.select("study", "table_name", "n_subjects", "n_covered",
                       (F.col("n_covered") / F.col("n_subjects")).alias("coverage"))


def subjects_missing_domains(spine: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Spine subjects with no record at all in a table, one row per (subject, table).

    Distinct (table, subject) pairs are formed first, so the anti join sees
    one row per subject and table however many records a subject has.
    """
    names = F.array(*[F.lit(n) for n in tables])
    expected = spine.select("usubjid", F.explode(names).alias("table_name"))
    present = _records(tables, "usubjid").distinct()
    return expected.join(present, ["table_name", "usubjid"], "left_anti").select(
        "usubjid", "table_name")


def orphan_domain_records(dm: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table, records whose subject has no demographics row at all.

    Records are counted per table and subject first (map-side partial
    aggregation), so the anti join sees one row per subject, not per record.
    """
    known = dm.select("usubjid").distinct()
    per_subject = (_records(tables, "usubjid").groupBy("table_name", "usubjid")
                   .agg(F.count(F.lit(1)).alias("n"))
                   .join(known, "usubjid", "left_anti"))
    counts = per_subject.groupBy("table_name").agg(
        F.sum("n").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_subjects"))
    return _per_table(counts, list(tables), ["orphan_rows", "orphan_subjects"])


def duplicate_record_report(tables: Mapping[str, DataFrame],
                            once_tables: tuple[str, ...] = ("demographics", "dispositions")) -> DataFrame:
    """Per table, rows, distinct whole rows, repeats, and multiply recorded subjects.

    Whole rows are identified by (subject, record number, a 64-bit hash of
    every column and of which columns are null), so the shuffle carries three
    small fields instead of the wide rows; equal record numbers mean equal
    rows in these exports, so the count is that of distinct whole rows. Rows
    are grouped first, then per subject, then totalled: three aggregates with
    map-side combining.
    """
    parts = []
    for name, df in tables.items():
        cols = [F.col(c) for c in df.columns]
        row_hash = F.xxhash64(*cols, F.array(*[c.isNull() for c in cols])).alias("_h")
        distinct_rows = df.groupBy("usubjid", "recno", row_hash).agg(F.count(F.lit(1)).alias("n"))
        per_subject = distinct_rows.groupBy("usubjid").agg(
            F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        multi = (F.count_if(F.col("rows") > 1) if name in once_tables
                 else F.lit(None).cast("bigint"))
        totals = per_subject.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.sum("distinct_rows"), F.lit(0)).cast("bigint").alias("n_distinct_rows"),
            multi.alias("multi_subjects"))
        parts.append(totals.select(
            F.lit(name).alias("table_name"), "n_rows", "n_distinct_rows",
            (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_repeat_rows"),
            "multi_subjects"))
    return _union(parts)


_OTHER_TABLES = ("microbiology", "pregnancy", "vital_signs", "lab_results", "dispositions",
                 "encounters", "symptom_history", "interventions")
_ALL_TABLES = ("demographics",) + _OTHER_TABLES

# Reference SQL (DuckDB): rows, subjects and repeated subjects per study prefix.
STUDY_ENROLMENT_COUNTS_SQL = """
SELECT substr(usubjid, 1, 7) AS study, count(*) AS n_rows, count(DISTINCT usubjid) AS n_subjects,
       count(DISTINCT usubjid) FILTER (WHERE usubjid IN (
           SELECT usubjid FROM demographics GROUP BY usubjid HAVING count(*) > 1)) AS n_repeated
FROM demographics GROUP BY substr(usubjid, 1, 7)
"""

# Reference SQL (DuckDB): records whose subject has no demographics row, per table.
ORPHAN_DOMAIN_RECORDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS orphan_rows, count(DISTINCT usubjid) AS orphan_subjects "
    f"FROM {t} WHERE usubjid NOT IN (SELECT usubjid FROM demographics)" for t in _OTHER_TABLES)

# Reference SQL (DuckDB): exact repeats and multiply recorded subjects, per table.
DUPLICATE_RECORD_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_repeat_rows, "
    + (f"(SELECT count(*) FROM (SELECT usubjid FROM {t} GROUP BY usubjid HAVING count(*) > 1))"
       if t in ("demographics", "dispositions") else "CAST(NULL AS BIGINT)")
    + " AS multi_subjects" for t in _ALL_TABLES)
