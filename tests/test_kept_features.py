"""The feature table kept over pulls, and alerts for overdue outcomes."""

from __future__ import annotations

import datetime as dt
import os

from helpers import frame
from pyspark.sql import functions as F

from wardline import jobs
from wardline.plans.kept_features import kept_features, refresh_features
from wardline.plans.study import DEFAULT_RUN
from wardline.streaming import ingest as st

PULLS = ["2021-01-10", "2022-01-10", "2023-01-10"]


def test_only_changed_patients_are_written(spark, scratch):
    one, two, three = (dt.date.fromisoformat(d) for d in PULLS)
    pulls = [{("a", "x"): (1.0, None), ("a", "y"): (None, "t"), ("b", "x"): (2.0, None), ("c", "x"): (3.0, None)},
             {("a", "x"): (1.0, None), ("a", "y"): (None, "T"), ("b", "x"): (2.0, None), ("d", "x"): (0.0, None)},
             {("a", "x"): (1.0, None), ("b", "x"): (2.0, None), ("c", "x"): (3.0, None), ("d", "x"): (0.0, None)}]
    written = [{"a", "b", "c"}, {"a", "c", "d"}, {"a", "c"}, set()]
    for i, (pull, date) in enumerate([*zip(pulls, PULLS), (pulls[-1], PULLS[-1])]):
        rows = spark.createDataFrame([(*k, *v) for k, v in pull.items()],
                                     "usubjid string, variable string, number double, text string")
        table = refresh_features(rows, scratch, date)
        assert {tuple(r)[:4] for r in table.collect()} == {(*k, *v) for k, v in pull.items()}
        versions = sorted(f for f in os.listdir(scratch) if f != "written")
        assert len(versions) == i + 1
        assert {r[0] for r in spark.read.parquet(f"{scratch}/{versions[-1]}").collect()} == written[i]
    assert {(r["usubjid"], r["changed_on"]) for r in kept_features(spark, scratch).collect()} == {
        ("a", one), ("b", one), ("c", three), ("d", two)}


def test_kept_table_equals_a_full_run(spark, small):
    table = jobs.refresh_patient_features(spark, small)
    from dataclasses import replace
    full = jobs.patient_features(spark, small, replace(DEFAULT_RUN, exported_before=DEFAULT_RUN.pull_date))
    kept = table.drop("changed_on")
    assert kept.count() == full.count() > 0
    assert kept.exceptAll(full.select(*kept.columns)).isEmpty()
    assert table.select("changed_on").distinct().count() > 1


def test_subjects_are_looked_up_once_for_all_blocks(spark, small):
    plan = jobs.patient_features(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LeftSemi") <= 1


def test_overdue_outcomes_do_not_depend_on_arrival(spark, scratch):
    at = lambda day: dt.datetime.fromisoformat(f"{day}T00:00:00+00:00")
    people = [("a", "2022-01-01T10:00"), ("b", "2022-01-01"), ("c", "2022-01-01"), ("c", "2022-02-01"), ("d", "2022-01"),
              ("e", "2022-12-20"), ("f", None), ("g", "2022-01-01"), ("h", "2022-12-11")]
    ends = [("a", "Death", at("2022-01-30")), ("b", "Death", at("2022-01-31")), ("b", "Alive", at("2022-03-01")),
            ("c", "", at("2022-01-02")), ("c", None, at("2022-01-02")), ("z", "Death", at("2022-01-02"))]
    admissions = frame(spark, "demographics", [dict(usubjid=u, rfstdtc=d) for u, d in people])
    outcomes = frame(spark, "dispositions", [dict(usubjid=u, dsterm=t, extracted_at=e) for u, t, e in ends])
    due = dt.date(2022, 1, 31)
    expected = {("b", due, due), ("c", due, None), ("g", due, None), ("h", dt.date(2023, 1, 10), None)}
    for order in ([0, 1, 2], [2, 1, 0]):
        base = f"{scratch}/{order[0]}"
        paths = st.StreamPaths(f"{base}/checkpoint", f"{base}/output")
        # Each pass lands another third of both tables and restarts the stream; the last repeats one.
        for n, part in enumerate([*order, order[0]]):
            for name, rows in (("dm", admissions), ("ds", outcomes)):
                rows.where(F.col("recno") % 3 == part).coalesce(1).write.mode("append").parquet(f"{base}/{name}")
            st.follow_outcomes(st.read_stream(spark, f"{base}/dm", "demographics", max_files_per_trigger=1),
                               st.read_stream(spark, f"{base}/ds", "dispositions"), paths)
        found = st.overdue_outcomes(spark, paths, "2023-01-10").collect()
        assert {(r[0], r[2], r[3] and r[3].date()) for r in found} == expected
