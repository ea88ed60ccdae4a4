"""Streaming jobs and the versioned merge: restarts, replays and batch order.

Input files are slices of the small snapshot written to a scratch folder, so
several micro-batches and restarts can be exercised.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from wardline.plans import encounters as ho_plan
from wardline.sources.merge import merge_latest
from wardline.sources.tables import read_table
from wardline.streaming import ingest as st


def land(df, folder, parts):
    """Write ``df`` as ``parts`` files, one per slice of recno, into ``folder``."""
    for i in range(parts):
        df.filter(F.pmod(F.col("recno"), F.lit(parts)) == i).coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(folder, f"part{i}"))


def _paths(scratch, name):
    return st.StreamPaths(os.path.join(scratch, name, "ck"), os.path.join(scratch, name, "out"))


def _move_in(src, dst, i):
    os.makedirs(dst, exist_ok=True)
    for f in os.listdir(os.path.join(src, f"part{i}")):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, f"part{i}", f), os.path.join(dst, f"p{i}-{f}"))


def test_symptom_stream_exactly_once_across_restarts(spark, small, scratch):
    sa = read_table(spark, small, "symptom_history")
    staged_src = os.path.join(scratch, "src")
    land(sa, staged_src, 3)
    landing = os.path.join(scratch, "landing")
    paths = _paths(scratch, "sym")
    for i in range(3):
        _move_in(staged_src, landing, i)
        # Copy of the first file again: the same records arrive twice.
        if i == 2:
            _move_in(staged_src, os.path.join(scratch, "again"), 0)
            for f in os.listdir(os.path.join(scratch, "again")):
                os.link(os.path.join(scratch, "again", f), os.path.join(landing, "dup-" + f))
        st.stage_symptom_records(st.read_stream(spark, landing, "symptom_history",
                                                max_files_per_trigger=1), paths)
    got = st.staged_symptom_records(spark, paths)
    want = (sa.filter(F.col("saoccur").isin("Y", "N")).dropDuplicates(["recno"])
            .select("recno", "usubjid", "sacat", "saterm",
                    (F.col("saoccur") == "Y").alias("occurred"), "extracted_at"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    quarantine = st.quarantined_symptom_records(spark, paths)
    assert quarantine.count() == sa.filter(~F.col("saoccur").isin("Y", "N")
                                           | F.col("saoccur").isNull()).select("recno").distinct().count()


def test_icu_stream_equals_batch_block(spark, small, scratch):
    ho = read_table(spark, small, "encounters")
    src = os.path.join(scratch, "src")
    land(ho, src, 4)
    landing = os.path.join(scratch, "landing")
    paths = _paths(scratch, "icu")
    for i in [3, 1, 0, 2]:
        _move_in(src, landing, i)
        st.maintain_icu_status(st.read_stream(spark, landing, "encounters"), paths)
    got = st.icu_status(spark, paths)
    want = ho_plan.icu_admission_block(ho).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_weekly_stream_counts_distinct_subjects(spark, small, scratch):
    dm = read_table(spark, small, "demographics")
    src = os.path.join(scratch, "src")
    land(dm, src, 2)
    landing = os.path.join(scratch, "landing")
    paths = _paths(scratch, "wk")
    for i in range(2):
        _move_in(src, landing, i)
        st.count_weekly_admissions(st.read_stream(spark, landing, "demographics"), paths)
    st.count_weekly_admissions(st.read_stream(spark, landing, "demographics"), paths)
    got = {r[0]: r[1] for r in st.weekly_admissions(spark, paths).collect()}
    from wardline.functions.dates import admission_date, epi_week_label
    want = {r[0]: r[1] for r in dm.select(epi_week_label(admission_date("rfstdtc")).alias("w"),
                                          "usubjid").filter("w is not null")
            .groupBy("w").agg(F.countDistinct("usubjid")).collect()}
    assert got == want


def test_merge_latest_laws(spark, small, scratch):
    ds = read_table(spark, small, "dispositions")
    want = ds.groupBy("usubjid").agg(F.max(F.struct("extracted_at", "recno")).alias("m")) \
        .select("usubjid", F.col("m.recno").alias("recno"))
    a, b = ds.filter(F.col("recno") % 2 == 0), ds.filter(F.col("recno") % 2 == 1)
    t1, t2 = os.path.join(scratch, "t1"), os.path.join(scratch, "t2")
    for batch in [a, b, a]:
        r1 = merge_latest(spark, t1, batch, ["usubjid"], ["extracted_at", "recno"])
    for batch in [b, a]:
        r2 = merge_latest(spark, t2, batch, ["usubjid"], ["extracted_at", "recno"])
    assert r1.exceptAll(r2).count() == 0 and r2.exceptAll(r1).count() == 0
    assert r1.select("usubjid", "recno").exceptAll(want).count() == 0
    assert r1.count() == ds.select("usubjid").distinct().count()
