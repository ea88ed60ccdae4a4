"""Build small domain tables from partial rows for hand-traced cases."""

from __future__ import annotations

import datetime as dt

from wardline.sources.schemas import DOMAIN_SCHEMAS, LOOKUP_SCHEMAS

EXPORTED = dt.datetime(2023, 1, 10, 0, 0, 0)


def frame(spark, table: str, rows: list[dict]):
    """A table with its declared schema; ``recno`` follows list order unless given."""
    schema = {**DOMAIN_SCHEMAS, **LOOKUP_SCHEMAS}[table]
    out = []
    for i, row in enumerate(rows):
        full = {f.name: None for f in schema.fields}
        if "recno" in full:
            full["recno"] = i
            full["extracted_at"] = EXPORTED
        full.update(row)
        out.append(tuple(full[f.name] for f in schema.fields))
    return spark.createDataFrame(out, schema)


def by_key(rows, key="usubjid"):
    return {r[key]: r for r in rows}
