"""Per-key row choices, common-term selection and quantile trimming.

Top-1-per-key choices are written as ``min``/``max`` over a struct whose
leading fields are the ordering and whose trailing fields are the row. That
is an ordinary aggregate with a map-side partial step, so a subject holding
a large share of the rows is reduced before the shuffle instead of being
sorted whole in one task, as a window over that subject would be.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_row(df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str],
            largest: bool = True) -> DataFrame:
    """Per key, the row with the greatest (or least) ``order`` tuple.

    Struct comparison is field by field, so ``order`` is a lexicographic
    sort key; put a unique tie-breaker (such as ``recno``) last.
    """
    payload = [c for c in columns if c not in keys]
    s = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in payload])
    agg = (F.max(s) if largest else F.min(s)).alias("_top")
    return df.groupBy(*keys).agg(agg).select(*keys, *[F.col("_top")[c].alias(c) for c in payload])


def latest_record(df: DataFrame, keys: Sequence[str], day: str, columns: Sequence[str],
                  seq: str = "recno") -> DataFrame:
    """Per key the row with the greatest ``day``; null days last, ties by file order."""
    d = F.col(day)
    return top_row(df, keys, [d.isNotNull(), d, -F.col(seq)], columns, largest=True)


def first_record(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                 seq: str = "recno") -> DataFrame:
    """Per key the first row in file order.

    The record number identifies a row (equal numbers are exact repeats), so
    one ``min_by`` per column picks every column from the same row; with
    fixed-width columns this is a hash aggregate.
    """
    payload = [c for c in columns if c not in keys and c != seq]
    aggs = [F.min_by(F.col(c), F.col(seq)).alias(c) for c in payload]
    if seq in columns:
        aggs.append(F.min(F.col(seq)).alias(seq))
    return df.groupBy(*keys).agg(*aggs)


def preferred_record(df: DataFrame, keys: Sequence[str], flag: str, columns: Sequence[str],
                     seq: str = "recno") -> DataFrame:
    """Per key the first row with ``flag`` true, else the first row, in file order."""
    rank = F.when(F.col(flag), F.lit(0)).otherwise(F.lit(1))
    return top_row(df, keys, [rank, F.col(seq)], columns, largest=False)


def drop_repeated_subjects(df: DataFrame, key: str = "usubjid") -> DataFrame:
    """Remove all rows of any key that occurs more than once (repeats included)."""
    payload = [c for c in df.columns if c != key]
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct(*payload)).alias("_row"))
            .filter(F.col("_n") == 1)
            .select(key, *[F.col("_row")[c].alias(c) for c in payload]))


def term_counts(df: DataFrame, term: str, flag: str | None = None) -> DataFrame:
    """Answers per term: non-null ``flag`` values, or rows when no flag is given."""
    n = F.count(F.col(flag)) if flag else F.count(F.lit(1))
    return df.groupBy(term).agg(n.alias("n"))


def common_terms(df: DataFrame, term: str, minimum: int, flag: str | None = None) -> list[str]:
    """Sorted non-null terms with at least ``minimum`` answers.

    Only the qualifying terms reach the driver; there are at most
    rows / ``minimum`` of them, and they become column names.
    """
    rows = (term_counts(df.filter(F.col(term).isNotNull()), term, flag)
            .filter(F.col("n") >= minimum).select(term).collect())
    return sorted(r[0] for r in rows)


def keep_common_terms(df: DataFrame, term: str, minimum: int, flag: str | None = None) -> DataFrame:
    """Rows whose term has at least ``minimum`` answers."""
    return df.filter(F.col(term).isin(common_terms(df, term, minimum, flag)))


def quantile_bounds(long: DataFrame, groups: Sequence[str], value: str,
                    probs: Sequence[float], names: Sequence[str],
                    approx_accuracy: int | None = None) -> DataFrame:
    """Per group, the count of non-null values and the requested quantiles.

    Exact quantiles interpolate linearly between order statistics (the
    p-quantile of n values sits at position 1 + (n-1)p). The exact aggregate
    keeps a per-group frequency map of distinct values, merged map-side; for
    very large groups pass ``approx_accuracy`` to use a bounded sketch.
    """
    v = F.col(value)
    if approx_accuracy is None:
        q = F.percentile(v, F.array(*[F.lit(p) for p in probs]))
    else:
        q = F.percentile_approx(v, list(probs), approx_accuracy)
    out = (long.filter(v.isNotNull()).groupBy(*groups)
           .agg(F.count(v).alias("n_values"), q.alias("_q")))
    return out.select(*groups, "n_values",
                      *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def trim_long(long: DataFrame, bounds: DataFrame, groups: Sequence[str], value: str,
              lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Null values strictly outside their group's [lo, hi]; rows are kept.

    ``bounds`` has one row per group (strata x variables), a size bounded by
    the number of variables, so it is broadcast.
    """
    b = bounds.select(*groups, F.col(lo).alias("_lo"), F.col(hi).alias("_hi"))
    cond = None
    for g in groups:
        c = F.col(f"l.{g}").eqNullSafe(F.col(f"b.{g}"))
        cond = c if cond is None else cond & c
    joined = long.alias("l").join(F.broadcast(b.alias("b")), cond, "left")
    v = F.col(f"l.{value}")
    kept = F.when((v < F.col("_lo")) | (v > F.col("_hi")), F.lit(None).cast("double")).otherwise(v)
    return joined.select(*[F.col(f"l.{c}") for c in long.columns if c != value], kept.alias(value))


def trim_wide_expr(column: str, stratum: Column, bounds: dict) -> Column:
    """Wide-table form: ``bounds`` maps stratum value (None allowed) to (lo, hi)."""
    v = F.col(quoted(column))
    out = None
    for s, (lo, hi) in bounds.items():
        cond = stratum.isNull() if s is None else (stratum == s)
        if lo is None or hi is None:
            val = v
        else:
            val = F.when((v < lo) | (v > hi), F.lit(None).cast("double")).otherwise(v)
        out = F.when(cond, val) if out is None else out.when(cond, val)
    return v if out is None else out.otherwise(v)


def quoted(column: str) -> str:
    """A column name as Spark reads it back, also with dots or backticks in it."""
    return "`" + column.replace("`", "``") + "`"


def columns_with_prefix(df: DataFrame, prefixes: Iterable[str]) -> list[str]:
    """Columns whose names start with one of the prefixes, in frame order."""
    prefixes = tuple(prefixes)
    return [c for c in df.columns if c.startswith(prefixes)]


def trim_outliers(df: DataFrame, prefixes: Sequence[str], stratum: str, lo: float = 0.025,
                  hi: float = 0.975, approx_accuracy: int | None = None) -> DataFrame:
    """Null values of the prefixed numeric columns strictly outside their stratum's quantiles.

    One aggregate over the unpivoted columns computes every (stratum,
    column) bound; the bounded result (strata x columns) is inlined as
    literals, so the rows are not joined or shuffled again.
    """
    cols = [c for c in columns_with_prefix(df, prefixes)
            if df.schema[c].dataType.typeName() in ("double", "float", "integer", "long")]
    if not cols:
        return df
    long = df.select(stratum, *map(quoted, cols)).unpivot([stratum], [*map(quoted, cols)], "variable", "value")
    rows = quantile_bounds(long, [stratum, "variable"], "value", (lo, hi), ["lo", "hi"],
                           approx_accuracy).collect()
    bounds: dict = {c: {} for c in cols}
    for r in rows:
        bounds[r["variable"]][r[stratum]] = (r["lo"], r["hi"])
    s = F.col(stratum)
    return df.withColumns({c: trim_wide_expr(c, s, bounds[c]) for c in cols})


def trim_upper_tail(df: DataFrame, prefixes: Sequence[str], hi: float = 0.975,
                    approx_accuracy: int | None = None) -> DataFrame:
    """Null values of the prefixed columns strictly above the overall ``hi`` quantile."""
    cols = columns_with_prefix(df, prefixes)
    if not cols:
        return df
    if approx_accuracy is None:
        aggs = [F.percentile(F.col(quoted(c)), hi).alias(c) for c in cols]
    else:
        aggs = [F.percentile_approx(F.col(quoted(c)), hi, approx_accuracy).cast("double").alias(c)
                for c in cols]
    row = df.agg(*aggs).first()
    out = {}
    for c in cols:
        v, bound = F.col(quoted(c)), row[c]
        out[c] = v if bound is None else F.when(v > bound, F.lit(None).cast(
            df.schema[c].dataType)).otherwise(v)
    return df.withColumns(out)


def trim_outliers_and_tail(df: DataFrame, prefixes: Sequence[str], stratum: str,
                           tail_prefixes: Sequence[str], lo: float = 0.025, hi: float = 0.975,
                           approx_accuracy: int | None = None) -> DataFrame:
    """``trim_outliers`` and ``trim_upper_tail`` with one pass over ``df``.

    All numeric columns of both families are unpivoted together; tail columns
    group without a stratum. One aggregate yields every bound, and the
    bounded result is inlined as literals.
    """
    numeric = ("double", "float", "integer", "long")
    tail = [c for c in columns_with_prefix(df, tail_prefixes)
            if df.schema[c].dataType.typeName() in numeric]
    strat = [c for c in columns_with_prefix(df, prefixes)
             if df.schema[c].dataType.typeName() in numeric and c not in tail]
    cols = strat + tail
    if not cols:
        return df
    long = (df.select(F.col(stratum).alias("_s"), *[F.col(quoted(c)).cast("double").alias(c) for c in cols])
            .unpivot(["_s"], [*map(quoted, cols)], "variable", "value"))
    group = F.when(F.col("variable").isin(*tail), F.lit(None)).otherwise(F.col("_s"))
    rows = quantile_bounds(long.withColumn("_g", group), ["_g", "variable"], "value", (lo, hi),
                           ["lo", "hi"], approx_accuracy).collect()
    bounds: dict = {c: {} for c in cols}
    for r in rows:
        bounds[r["variable"]][r["_g"]] = (r["lo"], r["hi"])
    s = F.col(stratum)
    out = {c: trim_wide_expr(c, s, bounds[c]) for c in strat}
    for c in tail:
        upper = bounds[c].get(None, (None, None))[1]
        v = F.col(quoted(c))
        out[c] = v if upper is None else F.when(v > upper, F.lit(None).cast(
            df.schema[c].dataType)).otherwise(v)
    return df.withColumns(out)
