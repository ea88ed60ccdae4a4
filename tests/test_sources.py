"""Reading exports: CSV text conventions, declared schemas, staging re-runs."""

from __future__ import annotations

import os

from wardline.sources.schemas import DOMAIN_SCHEMAS
from wardline.sources.tables import read_csv_table, read_domain, read_table, stage_domain_tables


def test_csv_blank_stays_blank_and_na_is_null(spark, scratch):
    path = os.path.join(scratch, "ds.csv")
    # Made-up disposition export: upper-case header, a blank cell, an NA cell, a quoted blank.
    with open(path, "w") as fh:
        fh.write("RECNO,USUBJID,DSTERM,DSDECOD,DSMODIFY,DSCDSTDY,DSDY,DSSTDY,EXTRACTED_AT,EXTRA\n")
        fh.write('1,S_1,,NA,"",3,NA, 4 ,2021-01-02T03:04:05Z,x\n')
        fh.write('2,S_2,Died,DEATH,x,,5,6,2021-01-03T00:00:00Z,y\n')
    df = read_csv_table(spark, path, "dispositions")
    assert df.schema == DOMAIN_SCHEMAS["dispositions"]
    rows = {r.usubjid: r for r in df.collect()}
    assert rows["S_1"].dsterm == "" and rows["S_1"].dsdecod is None and rows["S_1"].dsmodify == ""
    assert rows["S_1"].dscdstdy == 3 and rows["S_1"].dsdy is None and rows["S_1"].dsstdy == 4
    assert rows["S_2"].dscdstdy is None and rows["S_2"].dsterm == "Died"
    assert read_domain(spark, path, "dispositions").count() == 2


def test_parquet_read_keeps_declared_schema(spark, small):
    for name, schema in DOMAIN_SCHEMAS.items():
        assert read_table(spark, small, name).schema.fieldNames() == schema.fieldNames()


def test_staging_twice_overwrites(spark, small, scratch):
    out = os.path.join(scratch, "staged")
    first = {r.table_name: r for r in stage_domain_tables(spark, small, out).collect()}
    second = {r.table_name: r for r in stage_domain_tables(spark, small, out).collect()}
    assert first == second
    assert all(r.rows_read == r.rows_written for r in second.values())
    staged = spark.read.parquet(os.path.join(out, "symptom_history.parquet"))
    original = read_table(spark, small, "symptom_history")
    assert staged.exceptAll(original).count() == 0 and original.exceptAll(staged).count() == 0
