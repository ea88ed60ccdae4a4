"""Aggregations and reshaping: any-positive, pivots, unpivots, profiles."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_positive(df: DataFrame, keys: Sequence[str], value: str, out: str | None = None) -> DataFrame:
    """Per key the greatest value: true over false over null (or POSITIVE over NEGATIVE)."""
    return df.groupBy(*keys).agg(F.max(value).alias(out or value))


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, the rest of the row dropped."""
    return df.select(*keys).distinct()


def pivot_features(df: DataFrame, key: str, name: str, value: str, names: Iterable[str],
                   prefix: str = "") -> DataFrame:
    """Long to wide: one row per key, one column per listed name with its greatest value; absent cells null.

    Rows are reduced to one per key and name before they are spread over the
    columns, so the work does not grow with rows times columns.
    """
    names = list(names)
    if not names:
        return df.select(key).distinct()
    wide = df.groupBy(key).pivot(name, names).agg(F.max(value))
    return wide.toDF(key, *[f"{prefix}{n}" for n in names])


def unpivot_features(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                     variable: str = "variable", value: str = "value") -> DataFrame:
    """Wide to long, one row per id and column, nulls kept."""
    return df.unpivot(list(ids), list(columns), variable, value)


def frequency_table(df: DataFrame, cols: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per value combination; null is its own group."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def null_counts(df: DataFrame, columns: Sequence[str], where: Column | None = None) -> DataFrame:
    """One row per column: rows counted, nulls among them, unrounded null share.

    A single aggregate pass computes every count; only that one row is then
    unpivoted, so the cost does not grow with rows times columns.
    """
    if not columns:
        return df.sparkSession.createDataFrame(
            [], "variable string, n_rows bigint, n_null bigint, null_share double")
    counted = df if where is None else df.filter(where)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col("`" + c.replace("`", "``") + "`").isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    one = counted.agg(*aggs)
    pairs = [F.struct(F.lit(c).alias("variable"), F.col(f"_n{i}").alias("n_null")) for i, c in enumerate(columns)]
    long = one.select("_rows", F.inline(F.array(*pairs)))
    return long.select(
        "variable", F.col("_rows").alias("n_rows"), "n_null",
        F.when(F.col("_rows") > 0, F.col("n_null") / F.col("_rows")).alias("null_share"))


def sparse_flag(n_null: Column, n_rows: Column, threshold_num: int = 179, threshold_den: int = 200) -> Column:
    """True when the null share rounded to two places is at least 0.90.

    Rounding first makes the cut 0.895, tested exactly in integers; a
    column over no rows is never sparse.
    """
    return (n_rows > 0) & (n_null * threshold_den >= n_rows * threshold_num)


def missingness_profile(df: DataFrame, prefixes: Sequence[str], where: Column | None = None,
                        digits: int = 2) -> DataFrame:
    """Null share per column of the given name prefixes, rounded to ``digits`` places."""
    cols = [c for c in df.columns if c.startswith(tuple(prefixes))]
    counts = null_counts(df, cols, where)
    return counts.withColumn("null_share_rounded", F.round(F.col("null_share"), digits))


def drop_sparse_columns(df: DataFrame, families: Sequence[str], where: Column | None = None,
                        threshold_num: int = 179, threshold_den: int = 200) -> DataFrame:
    """Drop columns of the families whose rounded null share is at least 0.90.

    The decision is one aggregate over the rows; only one count per column
    reaches the driver.
    """
    cols = [c for c in df.columns if c.startswith(tuple(families))]
    counts = null_counts(df, cols, where)
    flag = sparse_flag(F.col("n_null"), F.col("n_rows"), threshold_num, threshold_den)
    gone = [r["variable"] for r in counts.filter(flag).select("variable").collect()]
    return df.drop(*gone)
