"""Date expressions: admission dates, calendar fields and epidemiological weeks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.text import as_col


def admission_date(c: str | Column) -> Column:
    """The first ten characters read as ``yyyy-MM-dd``; null when that fails.

    A bare month such as ``2020-03``, ``UNK`` or a blank gives null rather
    than the first of the month.
    """
    c = as_col(c)
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(head, "yyyy-MM-dd"))


def epi_week(d: str | Column) -> Column:
    """Sunday-start week number within the year of the week's Wednesday."""
    d = as_col(d)
    wednesday = F.date_add(d, 4 - F.dayofweek(d))
    return (F.floor((F.dayofyear(wednesday) - 1) / 7) + 1).cast("int")


def epi_year_label(d: str | Column, true_year: bool = False) -> Column:
    """Label year of an epidemiological week.

    By default the calendar year of the date, except that 29-31 December
    2019 belong to 2020 (so 2021-01-01 is labelled ``2021-53``). With
    ``true_year`` it is the year of the week's Wednesday, the year the week
    number counts in.
    """
    d = as_col(d)
    if true_year:
        return F.year(F.date_add(d, 4 - F.dayofweek(d))).cast("int")
    return F.when((d >= F.lit("2019-12-29").cast("date")) & (d <= F.lit("2019-12-31").cast("date")),
                  F.lit(2020)).otherwise(F.year(d)).cast("int")


def epi_week_label(d: str | Column, true_year: bool = False) -> Column:
    """``year-week`` label, unpadded, such as ``2020-1``; null for a null date."""
    d = as_col(d)
    return F.concat(epi_year_label(d, true_year).cast("string"), F.lit("-"),
                    epi_week(d).cast("string"))


def month_year_label(d: str | Column) -> Column:
    """Two-digit month, ``-``, four-digit year, such as ``03-2020``."""
    return F.date_format(as_col(d), "MM-yyyy")
