"""Term harmonisation through a dictionary of distinct terms.

Recoding a free-text column through many ordered rule stages directly on the
records would put every stage's regular expressions into each record's plan,
and a later filter on the recoded column would be pushed down by inlining all
stages into it. Instead the distinct raw terms are recoded once, the small
dictionary is written out (cutting its lineage), and the records are joined
to it. The written dictionary's size is known to Spark, which broadcasts it when
small; otherwise adaptive skew handling splits a term that holds many records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.rules import Stage, apply_stages
from wardline.functions.text import slugify
from wardline.session import materialise


@dataclass
class TermDictionary:
    """A materialised dictionary: ``raw`` -> ``canonical`` (and ``slug``)."""

    table: DataFrame
    raw: str


def build_dictionary(records: DataFrame, raw: str, stages: list[Stage],
                     slug_profile: str | None = None, count_rows: bool = False) -> TermDictionary:
    """Recode the distinct non-null values of ``raw`` and write the result out.

    Columns: ``raw``, ``canonical``, ``slug`` (when a profile is given) and
    ``n_rows`` (records per term, when ``count_rows``).
    """
    base = records.filter(F.col(raw).isNotNull())
    if count_rows:
        terms = base.groupBy(raw).agg(F.count(F.lit(1)).alias("n_rows"))
    else:
        terms = base.select(raw).distinct()
    terms = apply_stages(terms, raw, stages, "canonical")
    if slug_profile is not None:
        terms = terms.withColumn("slug", slugify("canonical", slug_profile))
    return TermDictionary(materialise(terms, "term_dictionary"), raw)


def harmonise(records: DataFrame, dictionary: TermDictionary, out: str,
              use: str = "slug") -> DataFrame:
    """Attach the dictionary's ``use`` column to ``records`` as ``out``.

    Null and unknown raw terms get null. Spark chooses the join from
    the size of the written dictionary.
    """
    side = dictionary.table.select(F.col(dictionary.raw).alias("_raw"), F.col(use).alias(out))
    return records.join(side, F.col(dictionary.raw) == F.col("_raw"), "left").drop("_raw")


def harmonize_terms(df: DataFrame, column: str, stages: list[Stage], out: str,
                    slug_profile: str | None = None) -> DataFrame:
    """Recode ``column`` through ordered rule stages (and optionally slug it) into ``out``.

    Builds the distinct-term dictionary, writes it out and joins it back.
    """
    raw = f"_{column}_raw"
    records = df.withColumn(raw, F.col(column))
    d = build_dictionary(records, raw, stages, slug_profile=slug_profile)
    use = "slug" if slug_profile is not None else "canonical"
    joined = harmonise(records, d, f"_{out}_h", use=use).drop(raw)
    if out in joined.columns:
        joined = joined.drop(out)
    return joined.withColumnRenamed(f"_{out}_h", out)
