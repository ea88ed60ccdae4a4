"""Derived analysis variables: composite flags, age bands, dates, BMI, nutrition."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.dates import epi_week, epi_week_label, epi_year_label, month_year_label
from wardline.functions.text import as_col


def composite_flag(cols: Iterable[str | Column]) -> Column:
    """True if any input is true, else false if any is false, else null.

    ``greatest`` skips nulls, unlike a logical OR, which gives null for
    (false, null).
    """
    cols = [as_col(c).cast("boolean") for c in cols]
    return cols[0] if len(cols) == 1 else F.greatest(*cols)


def _band(age: Column, breaks: list[int]) -> tuple[Column, Column]:
    """Left-closed band index bounds: (lower break, next break) of ``age``."""
    lower = None
    upper = None
    for lo, hi in zip(breaks[:-1], breaks[1:]):
        cond = (age >= lo) & (age < hi)
        lower = F.when(cond, F.lit(lo)) if lower is None else lower.when(cond, F.lit(lo))
        upper = F.when(cond, F.lit(hi)) if upper is None else upper.when(cond, F.lit(hi))
    return lower, upper


FIVE_YEAR_BREAKS = list(range(0, 101, 5)) + [120]
TEN_YEAR_BREAKS = list(range(0, 91, 10)) + [120]


def age_band_columns(age: str | Column) -> dict[str, Column]:
    """Five-year ``[lo,hi)`` and ten-year ``lo-(hi-1)`` / ``90+`` bands with bounds."""
    age = as_col(age)
    lo5, hi5 = _band(age, FIVE_YEAR_BREAKS)
    lo10, hi10 = _band(age, TEN_YEAR_BREAKS)
    label5 = F.concat(F.lit("["), lo5.cast("string"), F.lit(","), hi5.cast("string"), F.lit(")"))
    label10 = F.when(lo10 == 90, F.lit("90+")).otherwise(
        F.concat(lo10.cast("string"), F.lit("-"), (hi10 - 1).cast("string")))
    return {
        "agegp5": label5,
        "slider_agegp10": label10,
        "lower_age_bound": lo10.cast("int"),
        "upper_age_bound": (hi10 - 1).cast("int"),
    }


def age_bands(df: DataFrame, age: str = "age") -> DataFrame:
    """Add five- and ten-year age bands and the ten-year bounds."""
    return df.withColumns(age_band_columns(age))


def calendar_columns(date: str | Column) -> dict[str, Column]:
    """Calendar year, month and ``MM-yyyy`` label expressions of a date."""
    d = as_col(date)
    return {
        "calendar_year_admit": F.year(d),
        "calendar_month_admit": F.month(d),
        "slider_monthyear": month_year_label(d),
    }


def epi_week_columns(date: str | Column) -> dict[str, Column]:
    """Epidemiological week, label year and label expressions of a date."""
    d = as_col(date)
    return {
        "year_admit": epi_year_label(d),
        "epiweek_admit": epi_week(d),
        "year_epiweek_admit": epi_week_label(d),
    }



def bmi_calc(weight: str | Column, height: str | Column) -> Column:
    """weight / (height / 100)^2; null when either is null or height is 0."""
    w, h = as_col(weight), as_col(height)
    return F.when(h != 0, w / F.pow(h / 100, 2))


def body_mass_index(df: DataFrame, weight="vs_weight", height="vs_height", bmi="vs_bmi") -> DataFrame:
    """Add calculated BMI and the combined BMI (reported first)."""
    df = df.withColumn("vs_bmi_calc", bmi_calc(weight, height))
    return df.withColumn("bmi_comb", F.coalesce(F.col(bmi), F.col("vs_bmi_calc")))


def nutrition_expr(bmi: str | Column, age: str | Column) -> Column:
    """``under nutrition`` / ``normal nutrition`` by BMI and age, first rule wins."""
    b, a = as_col(bmi), as_col(age)
    under = ((b < 18.5) & (a < 65)) | ((b < 20.5) & (a > 64))
    normal = ((b > 18.4) & (a < 65)) | ((b > 20.4) & (a > 65))
    return F.when(under, F.lit("under nutrition")).when(normal, F.lit("normal nutrition"))


def embargo_expr(admit_date: str | Column, pull_date: str, days: int = 14) -> Column:
    """True when admitted after ``pull_date - days``; null for a null date."""
    cutoff = F.date_sub(F.lit(pull_date).cast("date"), days)
    return as_col(admit_date) > cutoff


def calendar_fields(df: DataFrame, date: str = "admit_date") -> DataFrame:
    """Add calendar year, month and ``MM-yyyy`` label of ``date`` (null for null)."""
    return df.withColumns(calendar_columns(date))


def epi_week_fields(df: DataFrame, date: str = "admit_date") -> DataFrame:
    """Add epidemiological week, label year and ``year-week`` label of ``date``."""
    return df.withColumns(epi_week_columns(date))


def nutrition_status(df: DataFrame, bmi: str = "bmi_comb", age: str = "age",
                     out: str = "und_nutr") -> DataFrame:
    """Add the nutrition class from BMI and age."""
    return df.withColumn(out, nutrition_expr(bmi, age))


def embargo_flag(df: DataFrame, pull_date: str, days: int = 14, date: str = "admit_date",
                 out: str = "embargo_length") -> DataFrame:
    """Add whether ``date`` lies within ``days`` before ``pull_date``."""
    return df.withColumn(out, embargo_expr(date, pull_date, days))
