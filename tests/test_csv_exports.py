"""CSV exports without record numbers keep their file order."""

from __future__ import annotations

import gzip
from dataclasses import replace

from wardline import jobs
from wardline.plans.study import DEFAULT_RUN, Study
from wardline.sources.tables import read_csv_table, read_domain


def test_rows_are_numbered_in_file_order_over_splits(spark, scratch):
    lines = ["USUBJID,MBTESTCD,MBTSTDTL,MBSTRESC,MBDY"] + [f"S_{i:05d},RSV,DETECTION,NEGATIVE,{i}" for i in range(3000)]
    for part, cut in enumerate([slice(1, 2001), slice(2001, None)]):
        with open(f"{scratch}/part-{part}.csv", "w") as out:
            out.write("\n".join([lines[0], *lines[cut]]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        rows = read_csv_table(spark, scratch, "microbiology").orderBy("recno").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r["mbdy"] for r in rows] == list(range(3000))
    assert len({r["recno"] for r in rows}) == 3000 and rows[0]["extracted_at"] is None


def test_numbered_rows_need_no_shuffle_and_stay_apart_in_compressed_files(spark, scratch):
    # Equal rows compress to far less than a byte each.
    for part in range(2):
        with gzip.open(f"{scratch}/part-{part}.csv.gz", "wt") as out:
            out.write("USUBJID,MBTESTCD,MBTSTDTL,MBSTRESC,MBDY\n" + f"S,RSV,DETECTION,NEGATIVE,{part}\n" * 30_000)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        table = read_csv_table(spark, scratch, "microbiology")
        assert "SortMergeJoin" not in table._jdf.queryExecution().executedPlan().toString()
        rows = table.orderBy("recno").select("recno", "mbdy").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len({r["recno"] for r in rows}) == 60_000 and [r["mbdy"] for r in rows] == [0] * 30_000 + [1] * 30_000


def test_cells_survive(spark, scratch):
    # Made-up notes with everything that CSV has to quote.
    with open(f"{scratch}/x.csv", "w", newline="") as out:
        out.write('USUBJID,DSTERM,DSDECOD,DSMODIFY,DSCDSTDY,DSDY,DSSTDY\n'
                  'S_1,"died, at ""home""\nlater",, padded ,NA,3,\n')
    row = read_domain(spark, f"{scratch}/x.csv", "dispositions").first()
    assert (row["dsterm"], row["dsdecod"], row["dsmodify"]) == ('died, at "home"\nlater', "", " padded ")
    assert (row["dscdstdy"], row["dsdy"], row["dsstdy"]) == (None, 3, None)


def test_large_exports_are_split_unless_cells_hold_line_breaks(spark, scratch):
    with open(f"{scratch}/microbiology.csv", "w") as out:
        out.write("RECNO,USUBJID,MBTESTCD,MBTSTDTL,MBSTRESC,MBDY\n")
        out.writelines(f"{i},S_{i:05d},RSV,DETECTION,NEGATIVE,{i}\n" for i in range(3000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        parts = [Study(spark, scratch, replace(DEFAULT_RUN, exports=scratch, **more)).table("microbiology")
                 .rdd.getNumPartitions() for more in ({}, {"multi_line": True})]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert parts[0] > 5 and parts[1] == 1


def test_first_records_equal_those_of_the_numbered_table(spark, small, scratch):
    labs = spark.read.parquet(f"{small}/lab_results.parquet").orderBy("recno").drop("recno", "extracted_at")
    labs.na.fill("NA").write.csv(f"{scratch}/lab_results.csv", header=True, emptyValue="", nullValue="NA", escape='"',
                                 ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    run = replace(DEFAULT_RUN, exports=scratch)
    rows = lambda df: sorted(map(repr, df.collect()))
    assert rows(jobs.laboratory_block(spark, small, run)) == rows(jobs.laboratory_block(spark, small))
