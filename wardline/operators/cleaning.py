"""Projection, decoding and value-cleaning operators (DataFrame -> DataFrame).

All are narrow transformations built from native expressions, so they stay
inside whole-stage code generation and add no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.text import (as_col, code_slug, decode, duration_number, to_number)


def project(df: DataFrame, keep: Iterable[str] | None = None, drop: Iterable[str] = (),
            rename: Mapping[str, str] | None = None,
            drop_prefixes: Iterable[str] = ()) -> DataFrame:
    """Keep, drop (by name or prefix) and rename columns."""
    if keep is not None:
        df = df.select(*keep)
    prefixes = tuple(drop_prefixes)
    gone = [c for c in df.columns if c in set(drop) or (prefixes and c.startswith(prefixes))]
    if gone:
        df = df.drop(*gone)
    if rename:
        df = df.withColumnsRenamed({k: v for k, v in rename.items() if k in df.columns})
    return df


def ensure_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add any of ``columns`` (name -> type) the frame lacks as typed nulls.

    Feature blocks only have the columns their data produced; code that
    names a column regardless treats an absent one as all null.
    """
    missing = {c: F.lit(None).cast(t) for c, t in columns.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def decode_values(df: DataFrame, column: str, mapping: Mapping, out: str | None = None) -> DataFrame:
    """Closed code list: mapped codes get their value, anything else null."""
    return df.withColumn(out or column, decode(column, dict(mapping)))


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Text to double for plain decimal numbers; blanks and junk become null."""
    return df.withColumns({c: to_number(c) for c in columns})


def prefer_coded_term(raw: str | Column, coded: str | Column, null_wins: bool) -> Column:
    """Upper-cased verbatim term, replaced by a non-blank coded term.

    With ``null_wins`` a null coded term nulls the result (symptom records);
    otherwise a null coded term is ignored (treatment records).
    """
    raw, coded = as_col(raw), as_col(coded)
    if null_wins:
        return F.when(coded.isNull() | (coded != ""), coded).otherwise(F.upper(raw))
    return F.when(coded.isNotNull() & (coded != ""), coded).otherwise(F.upper(raw))


def override_by_condition(df: DataFrame, column: str, rules: list[tuple[Column, Column]]) -> DataFrame:
    """Set ``column`` from the first matching ``(condition, value)``, else keep it."""
    expr = None
    for cond, value in rules:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return df if expr is None else df.withColumn(column, expr.otherwise(F.col(column)))


def limits_expr(code: Column, value: Column, limits: Mapping[str, tuple[float, float]]) -> Column:
    """``value`` when inside its code's inclusive limits (unlisted codes pass)."""
    out = None
    for test, (lo, hi) in limits.items():
        cond = code == test
        inside = F.when(value.between(lo, hi), value)
        out = F.when(cond, inside) if out is None else out.when(cond, inside)
    return value if out is None else out.otherwise(value)


def null_out_of_range(df: DataFrame, code: str, value: str,
                      limits: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Null values outside per-code inclusive limits; unlisted codes pass."""
    return df.withColumn(value, limits_expr(F.col(code), F.col(value), limits))


def rescale_units(df: DataFrame, code: str, value: str, codes: Iterable[str],
                  above: float = 100, divisor: float = 1000) -> DataFrame:
    """Divide values above ``above`` by ``divisor`` for the listed codes, once."""
    v = F.col(value)
    return df.withColumn(value, F.when(F.col(code).isin(*codes) & (v > above), v / divisor)
                         .otherwise(v))


def age_in_years(age: str | Column, unit: str | Column) -> Column:
    """Age to years: YEARS as is, MONTHS / 12, DAYS / 365.25; others and negatives null."""
    age, unit = as_col(age), as_col(unit)
    years = (F.when(unit == "YEARS", age)
             .when(unit == "MONTHS", age / 12)
             .when(unit == "DAYS", age / 365.25))
    return F.when(years >= 0, years)


def normalize_age(df: DataFrame, age: str = "age", unit: str = "ageu", out: str = "age") -> DataFrame:
    """Replace age by age in years (see ``age_in_years``)."""
    return df.withColumn(out, age_in_years(age, unit))


def cap_age(age: str | Column, maximum: float = 120) -> Column:
    """Ages above ``maximum`` are implausible and become null."""
    age = as_col(age)
    return F.when(age <= maximum, age)


def clean_durations(df: DataFrame, column: str, out: str) -> DataFrame:
    """Digits and dots of a duration read as a number; unreadable rows dropped."""
    return df.withColumn(out, duration_number(column)).filter(F.col(out).isNotNull())


def qualify_test_code(code: str | Column, qualifier: str | Column, qualified_code: str,
                      blank_as: str = "unknown", null_as: str = "na") -> Column:
    """Lower-cased test code; one code gets the slugged qualifier appended (oxygen source for OXYSAT)."""
    code, qualifier = as_col(code), as_col(qualifier)
    q = (F.when(qualifier.isNull(), F.lit(null_as))
         .when(qualifier == "", F.lit(blank_as))
         .otherwise(code_slug(qualifier)))
    return F.when(code == qualified_code, F.concat(F.lower(code), F.lit("_"), q)).otherwise(
        F.lower(code))


def first_available(df: DataFrame, columns: Iterable[str], out: str) -> DataFrame:
    """First non-null value by priority."""
    return df.withColumn(out, F.coalesce(*[F.col(c) for c in columns]))


def null_negative(df: DataFrame, prefixes: Iterable[str]) -> DataFrame:
    """Null negative values in every column whose name starts with a prefix."""
    prefixes = tuple(prefixes)
    targets = [c for c in df.columns if c.startswith(prefixes)]
    return df.withColumns({c: F.when(F.col(c) >= 0, F.col(c)) for c in targets}) if targets else df


def implausible_resp_expr(resp: str | Column, age: str | Column) -> Column:
    """Respiratory rate, null when at most 3, or at most 5 with age under 10."""
    resp, age = as_col(resp), as_col(age)
    bad = (resp <= 3) | ((resp <= 5) & (age < 10))
    return F.when(bad, F.lit(None).cast("double")).otherwise(resp)


def null_implausible_resp(df: DataFrame, resp: str = "vs_resp", age: str = "age") -> DataFrame:
    """Null implausible respiratory rates (see ``implausible_resp_expr``)."""
    if resp not in df.columns:
        return df
    return df.withColumn(resp, implausible_resp_expr(resp, age))


def filter_records(df: DataFrame, include: Mapping[str, Iterable] | None = None,
                   exclude: Mapping[str, Iterable] | None = None,
                   not_null: Iterable[str] = (), keep_null: Iterable[str] = ()) -> DataFrame:
    """Keep rows whose columns take listed values and drop excluded values.

    ``include`` keeps rows whose column is one of the values (null fails);
    ``exclude`` drops rows whose column is one of the values, and also rows
    where it is null unless the column is listed in ``keep_null``;
    ``not_null`` drops rows with a null in those columns.
    """
    # A null predicate drops the row, which gives the null handling above;
    # plain comparisons keep the predicates translatable for scan pushdown.
    conds = [F.col(c).isin(*values) for c, values in (include or {}).items()]
    keep = set(keep_null)
    for c, values in (exclude or {}).items():
        outside = ~F.col(c).isin(*values)
        conds.append((outside | F.col(c).isNull()) if c in keep else outside)
    conds += [F.col(c).isNotNull() for c in not_null]
    for cond in conds:
        df = df.filter(cond)
    return df


def study_from_subject(df: DataFrame, subject: str = "usubjid", out: str = "study") -> DataFrame:
    """Add the study prefix (first seven characters of the subject identifier)."""
    from wardline.functions.text import study_of
    return df.withColumn(out, study_of(subject))
