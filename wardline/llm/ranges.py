"""Contiguous parts of an ordered key, cut at quantiles, and running totals over them."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def shuffle_parts(spark: SparkSession) -> int:
    """Number of parts that suits the session's shuffles."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def quantile_cuts(df: DataFrame, key: str, parts: int) -> list:
    """At most ``parts - 1`` ascending values of ``key`` that cut the rows into similar parts."""
    if parts < 2:
        return []
    shares = [i / parts for i in range(1, parts)]
    found = df.agg(F.percentile_approx(key, shares, max(10_000, 10 * parts))).first()[0]
    return sorted(set(found or []))


def part_of(key: str, cuts: list) -> Column:
    """Number of cuts at or below the key: 0 for the first part; null keys fall in part 0.

    The cuts are compared in two levels, so the work per row grows with the
    square root of their number.
    """
    if not cuts:
        return F.lit(0)
    width = isqrt(len(cuts)) + 1
    groups = [cuts[i:i + width] for i in range(0, len(cuts), width)]
    heads = F.array(*[F.lit(g[0]) for g in groups])
    inner = F.array(*[F.array(*[F.lit(c) for c in g]) for g in groups])
    group = F.size(F.filter(heads, lambda c: c <= F.col(key)))
    within = F.size(F.filter(F.get(inner, group - 1), lambda c: c <= F.col(key)))
    return F.when(group > 0, (group - 1) * width + within).otherwise(0)


def with_running_totals(df: DataFrame, part: str, order: list[str], totals: dict[str, Column]) -> DataFrame:
    """Add, for each of ``totals``, its sum over all rows before this one.

    Rows are ordered by part and then by ``order``. Every part is summed on its
    own; only one row per part is gathered to add what lies before each part.
    ``df`` is read twice and should be a written table.
    """
    sums = df.groupBy(part).agg(*[F.sum(c).alias(f"before_{n}") for n, c in totals.items()])
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(part, *[F.coalesce(F.sum(f"before_{n}").over(earlier), F.lit(0)).alias(f"before_{n}")
                                 for n in totals])
    own = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = df.select("*", *[F.coalesce(F.sum(c).over(own), F.lit(0)).alias(n) for n, c in totals.items()])
    return (summed.join(before, part)
            .withColumns({n: F.col(n) + F.col(f"before_{n}") for n in totals})
            .drop(*[f"before_{n}" for n in totals]))
