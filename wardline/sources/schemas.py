"""Declared schemas of the nine long-format domain tables and the two lookups.

Every domain table starts with the source record number ``recno`` and the
subject ``usubjid`` and ends with the export instant ``extracted_at``.
Column names are matched case-insensitively when reading.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()
L = T.LongType()
TS = T.TimestampType()


def _domain(*cols: tuple[str, T.DataType]) -> T.StructType:
    fields = [T.StructField("recno", L), T.StructField("usubjid", S)]
    fields += [T.StructField(name, dtype) for name, dtype in cols]
    fields.append(T.StructField("extracted_at", TS))
    return T.StructType(fields)


DOMAIN_SCHEMAS: dict[str, T.StructType] = {
    "demographics": _domain(
        ("studyid", S), ("rfstdtc", S), ("age", D), ("ageu", S), ("sex", S),
        ("ethnic", S), ("country", S)),
    "microbiology": _domain(
        ("mbtestcd", S), ("mbtstdtl", S), ("mbstresc", S), ("mbdy", I)),
    "pregnancy": _domain(("rptestcd", S), ("rpstresc", S)),
    "vital_signs": _domain(
        ("vstestcd", S), ("vscat", S), ("vsstresn", S), ("vsstresu", S), ("vso2src", S),
        ("vsdy", I)),
    "lab_results": _domain(
        ("lbdy", I), ("lbtestcd", S), ("lbcat", S), ("lborres", S)),
    "dispositions": _domain(
        ("dsterm", S), ("dsdecod", S), ("dsmodify", S), ("dscdstdy", I), ("dsdy", I),
        ("dsstdy", I)),
    "encounters": _domain(
        ("hoterm", S), ("hodecod", S), ("hooccur", S), ("hody", I), ("hostdy", I),
        ("hoendy", I), ("hodur", S), ("hocdstdy", I)),
    "symptom_history": _domain(
        ("studyid", S), ("saterm", S), ("sacat", S), ("samodify", S), ("sapresp", S),
        ("saoccur", S), ("sady", I), ("sastdy", I), ("sadur", S), ("satpt", S)),
    "interventions": _domain(
        ("studyid", S), ("intrt", S), ("inmodify", S), ("incat", S), ("inpresp", S),
        ("inoccur", S), ("inevintx", S), ("indur", S), ("indy", I), ("instdy", I),
        ("inendy", I), ("incdstdy", I), ("inindc", S)),
}

LOOKUP_SCHEMAS: dict[str, T.StructType] = {
    "iso_countries": T.StructType([
        T.StructField("alpha_3", S), T.StructField("name", S), T.StructField("common_name", S)]),
    "country_income": T.StructType([
        T.StructField("iso3c", S), T.StructField("income", S), T.StructField("region", S)]),
}

DOMAINS = tuple(DOMAIN_SCHEMAS)

# Domain tables other than demographics, in the order reports list them.
CLINICAL_DOMAINS = ("microbiology", "pregnancy", "vital_signs", "lab_results",
                    "dispositions", "encounters", "symptom_history", "interventions")

# Columns a source may lack; they are added as typed nulls.
OPTIONAL_COLUMNS = {name: {"extracted_at"} for name in DOMAINS}
OPTIONAL_COLUMNS["symptom_history"].add("satpt")
