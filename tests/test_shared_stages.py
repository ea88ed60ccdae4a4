"""Harmonised tables are shared between runs until their source changes."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path

from pyspark.sql import functions as F

import wardline
from wardline.operators import dictionary
from wardline.plans import study
from wardline.plans.study import DEFAULT_RUN, Study
from wardline.plans.treatments import harmonized_treatments


def test_stage_is_reused_until_its_source_changes(spark, small, scratch):
    source = f"{scratch}/interventions.parquet"
    spark.read.parquet(f"{small}/interventions.parquet").write.parquet(source)
    first, second = (Study(spark, scratch).treatments for _ in range(2))
    assert first.inputFiles() == second.inputFiles()
    spark.read.parquet(f"{small}/interventions.parquet").limit(50).write.mode("append").parquet(source)
    third = Study(spark, scratch).treatments
    assert set(third.inputFiles()).isdisjoint(first.inputFiles())
    assert third.count() > first.count()


def test_runs_of_different_dates_share_harmonised_treatments(spark, small):
    runs = [replace(DEFAULT_RUN, exported_before=date) for date in (None, "2021-01-10", "2022-01-10")]
    whole, *parts = (Study(spark, small, run) for run in runs)
    for part in parts:
        assert set(part.treatments.inputFiles()) == set(whole.treatments.inputFiles())
        alone = harmonized_treatments(part.table("interventions"))
        assert part.treatments.columns == alone.columns
        assert 0 < part.treatments.count() == alone.count() < whole.treatments.count()
        assert part.treatments.exceptAll(alone).isEmpty()


def test_a_change_of_the_harmonising_code_gives_a_new_stage(spark, small, scratch, monkeypatch):
    shutil.copytree(Path(wardline.__file__).parent, f"{scratch}/code")
    spark.read.parquet(f"{small}/interventions.parquet").write.parquet(f"{scratch}/interventions.parquet")
    monkeypatch.setattr(study, "files", lambda package: Path(scratch, "code"))
    changed = F.col("treatment").startswith("changed_")
    study.code_state.cache_clear()
    assert Study(spark, scratch).treatments.where(changed).isEmpty()
    # The same change in the file and in the running code.
    module = Path(scratch, "code/functions/text.py")
    module.write_text(module.read_text().replace("F.lower(transliterate(c))", 'F.concat(F.lit("changed_"), F.lower(c))'))
    monkeypatch.setattr(dictionary, "slugify", lambda c, profile: F.concat(F.lit("changed_"), F.lower(c)))
    study.code_state.cache_clear()
    assert not Study(spark, scratch).treatments.where(changed).isEmpty()
    study.code_state.cache_clear()
