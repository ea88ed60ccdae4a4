"""Inputs that exports bring along: dotted names, other accents, small groups; and repeated publishing."""

import pytest
from pyspark.sql import functions as F

from wardline import jobs
from wardline.functions.text import transliterate
from wardline.operators.cleaning import qualify_test_code
from wardline.operators.ranking import trim_outliers, trim_outliers_and_tail, trim_upper_tail
from wardline.operators.reshape import null_counts
from wardline.plans.reports import approx_distinct_subjects_per_term
from wardline.sources.tables import read_current, write_stage


def test_columns_with_dots_and_quotes_are_trimmed_and_counted(spark):
    names = ["vs_o2 2.5 l", "vs_it's \\ `odd`"]
    df = spark.createDataFrame([("a", float(i), float(-i)) for i in range(100)], ["s", *names])
    assert trim_outliers(df, ["vs_"], "s").agg(*[F.count(F.col("`" + n.replace("`", "``") + "`")) for n in names]).first() == (94, 94)
    assert trim_upper_tail(df, ["vs_"]).where(F.col(f"`{names[0]}`").isNull()).count() == 3
    assert trim_outliers_and_tail(df, names[:1], "s", names[1:]).columns == df.columns
    assert [tuple(r)[:3] for r in null_counts(df, names).collect()] == [(n, 100, 0) for n in names]


def test_accents_beyond_western_european_letters(spark):
    text = F.lit("Šižğő Łódź é ñ ı Straße")
    assert spark.range(1).select(transliterate(text)).first()[0] == "Sizgo Lodz e n i Strasse"


def test_spaces_in_test_codes_stay(spark):
    df = spark.createDataFrame([("CAP REFIL", None), ("OXYSAT", "ROOM AIR")], "code string, source string")
    assert [r[0] for r in df.select(qualify_test_code("code", "source", "OXYSAT")).collect()] == [
        "cap refil", "oxysat_room_air"]


def test_small_groups_are_counted_within_five_percent(spark):
    rows = spark.range(45_000).select((F.col("id") % 3000).cast("string").alias("treatment"),
                                      F.concat(F.lit("S_"), "id").alias("usubjid"))
    found = approx_distinct_subjects_per_term(rows)
    assert found.where(F.abs(F.col("n_subjects_approx") - 15) > 0.75).count() == 0


def test_a_published_table_survives_the_next_run(spark, small):
    first = jobs.icu_admission_block(spark, small)
    rows = sorted(map(tuple, first.collect()), key=str)
    second = jobs.icu_admission_block(spark, small)
    assert sorted(map(tuple, first.collect()), key=str) == rows == sorted(map(tuple, second.collect()), key=str)


def test_a_failed_write_leaves_the_current_version(spark, scratch):
    write_stage(spark.range(3), f"{scratch}/t")
    with pytest.raises(Exception):
        write_stage(spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("int").alias("id")), f"{scratch}/t")
    assert read_current(spark, f"{scratch}/t").count() == 3


def test_variants_that_correct_known_quirks(spark, small):
    flags = jobs.pregnancy_collapsed_flags(spark, small)
    assert flags.count() == flags.select("usubjid").distinct().count()
    latest, anyone = jobs.icu_admission_block(spark, small), jobs.icu_admission_any_yes(spark, small)
    assert latest.where("ever_icu").select(anyone.columns).exceptAll(anyone).count() == 0
    assert latest.count() == anyone.count()
    kept = jobs.symptom_terms_by_category(spark, small)
    assert jobs.harmonized_clinical_terms(spark, small).select(kept.columns).exceptAll(kept).count() == 0
