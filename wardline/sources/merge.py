"""Merging successive exports into a persistent table keyed by subject.

The target is a folder of versions ``v=<n>``; a merge reads the newest
complete version, combines it with the incoming batch, keeps the newest
export per key and writes the result as the next version. A version becomes
visible only once fully written (its ``_SUCCESS`` marker exists), so a
failed merge leaves the previous version current. The merge is a per-key
``max`` over (export instant, record number), hence independent of batch
boundaries and order, and idempotent when a batch is applied again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.ranking import top_row

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def latest_version(spark: SparkSession, target: str) -> int | None:
    """Number of the newest complete version in ``target``, or None."""
    fs, root, jvm = _fs(spark, target)
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(VERSION_PREFIX)):
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        n = int(name[len(VERSION_PREFIX):])
        best = n if best is None or n > best else best
    return best


def _version_path(target: str, n: int) -> str:
    return f"{target.rstrip('/')}/{VERSION_PREFIX}{n:08d}"


def read_current(spark: SparkSession, target: str, schema) -> DataFrame:
    """The current version of the target (empty with ``schema`` when none)."""
    n = latest_version(spark, target)
    if n is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_version_path(target, n))


def merge_latest(spark: SparkSession, target: str, batch: DataFrame, keys: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Merge ``batch`` into ``target``: per key the row greatest in ``order`` wins.

    Returns the new current version.
    """
    current = read_current(spark, target, batch.schema)
    combined = current.unionByName(batch.select(*current.columns))
    cols = [c for c in combined.columns if c not in keys]
    merged = top_row(combined, list(keys), [F.col(c) for c in order], cols, largest=True)
    merged = merged.select(*batch.columns)
    n = latest_version(spark, target)
    path = _version_path(target, 0 if n is None else n + 1)
    merged.write.mode("overwrite").parquet(path)
    return spark.read.schema(batch.schema).parquet(path)
