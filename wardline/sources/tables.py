"""Reading domain tables and lookups, and staging them as Parquet.

Parquet sources are scanned with only the declared columns, so Catalyst
prunes columns and pushes filters into the scan. Headed CSV exports are read
as text and cast by name; in text columns a blank cell stays blank and the
literal ``NA`` becomes null, matching how the study exports distinguish the
two.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.session import materialise
from wardline.sources.schemas import DOMAIN_SCHEMAS, LOOKUP_SCHEMAS, OPTIONAL_COLUMNS

ALL_SCHEMAS = {**DOMAIN_SCHEMAS, **LOOKUP_SCHEMAS}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _conform(df: DataFrame, name: str, from_text: bool) -> DataFrame:
    schema = ALL_SCHEMAS[name]
    by_lower = {c.lower(): c for c in df.columns}
    optional = OPTIONAL_COLUMNS.get(name, set())
    cols: list[Column] = []
    for field in schema.fields:
        src = by_lower.get(field.name)
        if src is None:
            if field.name not in optional:
                raise ValueError(f"table {name} lacks column {field.name}")
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        col = F.col(f"`{src}`")
        if from_text and isinstance(df.schema[src].dataType, T.StringType):
            if isinstance(field.dataType, T.StringType):
                col = F.when(col.isNull(), F.lit("")).when(col == "NA", F.lit(None)).otherwise(col)
            else:
                col = F.when(F.trim(col).isin("", "NA"), F.lit(None)).otherwise(
                    F.trim(col)).try_cast(field.dataType)
        elif df.schema[src].dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema and lower-case names."""
    return _conform(spark.read.parquet(table_path(root, name)), name, from_text=False)


def has_open_quotes(spark: SparkSession, path: str) -> bool:
    """Whether a line of text files holds an odd number of quotes, as where a quoted cell breaks over lines."""
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv_table(spark: SparkSession, path: str, name: str, multi_line: bool | None = None) -> DataFrame:
    """Read headed CSV exports of table ``name`` (a file, or a folder of files) with its declared schema.

    Exports without record numbers get them from file order, see
    ``number_rows``. If cells hold line breaks, each file must be read by one task;
    otherwise large files are split over many. ``multi_line`` tells which it is.
    Left out, the lines are searched for quotes that stay open.
    """
    if multi_line is None:
        multi_line = has_open_quotes(spark, path)
    raw = spark.read.csv(path, header=True, inferSchema=False, emptyValue="", escape='"', multiLine=multi_line)
    if "recno" not in (c.lower() for c in raw.columns):
        raw = number_rows(raw, name)
    return _conform(raw, name, from_text=True)


def number_rows(scan: DataFrame, name: str) -> DataFrame:
    """Number the rows of a file scan as ``recno``, in order of file path and of rows within a file.

    The rows are written with the file split they came from, so their numbers
    stay the same however often they are read. A row's number is that of all rows
    in earlier splits plus its place in its own, whether or not files are compressed.
    """
    placed = scan.select("*", F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.file_block_start").alias("_start"),
                         F.monotonically_increasing_id().alias("_row"))
    rows = materialise(placed, f"{name}_export")
    splits = rows.groupBy("_file", "_start").agg(F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_start", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
                                                - F.col("_first_row")).alias("_shift"))
    # One row per file split, so every reader of the rows is spared a shuffle of them.
    return (rows.join(F.broadcast(offsets), ["_file", "_start"]).withColumn("recno", F.col("_row") + F.col("_shift"))
            .drop("_file", "_start", "_row", "_shift"))


def stage_domain_tables(spark: SparkSession, root: str, out_root: str,
                        names: tuple[str, ...] = tuple(DOMAIN_SCHEMAS)) -> DataFrame:
    """Stage each domain table unchanged as Parquet below ``out_root``.

    Rows are written as read (repeats, blanks and nulls included) and sorted
    by ``recno`` within files so later first-row choices can rely on it.
    Re-running overwrites the staged tables. Returns one row per table with
    the rows read and the rows found in the staged copy.
    """
    rows = []
    for name in names:
        df = read_table(spark, root, name)
        target = table_path(out_root, name)
        df.sortWithinPartitions("recno").write.mode("overwrite").parquet(target)
        staged = spark.read.parquet(target)
        read_n = spark.read.parquet(table_path(root, name)).count()
        rows.append((name, read_n, staged.count()))
    schema = "table_name string, rows_read bigint, rows_written bigint"
    return spark.createDataFrame(rows, schema)


def write_stage(df: DataFrame, path: str) -> DataFrame:
    """Publish a table as a new version below ``path`` and return that version.

    Earlier versions stay, so results that still read them keep working. A
    version becomes current only once it is completely written.
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(f"{path}/{version}")
    spark = df.sparkSession
    spark.range(1, numPartitions=1).select(F.lit(version).alias("version")).write.mode("append").parquet(
        f"{path}/written")
    return spark.read.parquet(f"{path}/{version}")


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The latest completely written version of a published table."""
    version = spark.read.parquet(f"{path}/written").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{path}/{version}")


def read_domain(spark: SparkSession, path: str, domain: str, multi_line: bool | None = None) -> DataFrame:
    """Read one domain table from a Parquet file or folder, or a headed ``.csv`` export.

    ``multi_line`` is that of :func:`read_csv_table`.
    """
    if path.lower().endswith(".csv"):
        return read_csv_table(spark, path, domain, multi_line)
    return _conform(spark.read.parquet(path), domain, from_text=False)


def source_state(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the paths, sizes and modification times of all files below ``paths``; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    marks = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    total, count = files.agg(F.sum(marks), F.count(F.lit(1))).first()
    return f"{count}-{total}"
