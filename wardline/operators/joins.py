"""Subject-keyed joins: lookups, block merges, ICU-period restriction, assembly."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich_country(df: DataFrame, lookup: DataFrame, code: str = "country") -> DataFrame:
    """Replace an alpha-3 code by country name, income group and region.

    Unknown, blank or null codes give nulls and the row stays. The lookup
    has one row per ISO code, a fixed-size reference list.
    """
    lk = lookup.select(F.col("alpha_3").alias("_code"), F.col("country").alias("_country"),
                       "income", "region")
    joined = df.join(lk, F.col(code) == F.col("_code"), "left")
    cols = [F.col("_country").alias(c) if c == code else F.col(c) for c in df.columns]
    return joined.select(*cols, "income", "region")


def merge_blocks(blocks: Sequence[DataFrame], key: str = "usubjid") -> DataFrame:
    """Full outer equi-join of feature blocks on the subject key."""
    return reduce(lambda a, b: a.join(b, key, "full"), blocks)


def attach_subject_flag(long: DataFrame, flags: DataFrame, key: str = "usubjid") -> DataFrame:
    """Many-to-one full join of a per-subject flag; flag-only subjects gain a row."""
    return long.join(flags, key, "full")


def events_from_start(events: DataFrame, periods: DataFrame, day: str, start: str,
                      key: str = "usubjid") -> DataFrame:
    """Events of subjects in ``periods`` on or after the period start day.

    No upper bound; a null on either side drops the event.
    """
    p = periods.select(F.col(key).alias("_k"), F.col(start).alias("_start"))
    cond = (F.col(key) == F.col("_k")) & (F.col(day) >= F.col("_start"))
    return events.join(p, cond, "left_semi")


def assemble_wide(spine: DataFrame, blocks: Sequence[DataFrame], key: str = "usubjid") -> DataFrame:
    """Successive left joins onto a spine; subjects absent from it are lost.

    A column name already present gets ``_x`` on the left and ``_y`` on the
    right.
    """
    out = spine
    for block in blocks:
        shared = [c for c in block.columns if c != key and c in out.columns]
        if shared:
            out = out.withColumnsRenamed({c: f"{c}_x" for c in shared})
            block = block.withColumnsRenamed({c: f"{c}_y" for c in shared})
        out = out.join(block, key, "left")
    return out
