"""Coronavirus detection and identification results per subject."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.derive import composite_flag

DETECTION_TESTS = ("CRONAVIR", "SARSCOV2")
# Organism names that identify SARS-CoV-2 and the coronavirus family.
IDENTIFIED_ORGANISMS = {
    "sarscov2": "SEVERE ACUTE RESPIRATORY SYNDROME CORONAVIRUS 2",
    "cronavir": "CORONAVIRIDAE",
}


def _detection_code():
    """2 for a positive result, 1 for a negative one, null otherwise (max = best)."""
    r = F.col("mbstresc")
    return F.when(r == "POSITIVE", F.lit(2)).when(r.isin("NEGATIVE", "NO"), F.lit(1))


def _detection_label(code):
    return F.when(code == 2, F.lit("POSITIVE")).when(code == 1, F.lit("NEGATIVE"))


def _detection_rows(mb: DataFrame) -> DataFrame:
    return mb.filter((F.col("mbtstdtl") == "DETECTION") & F.col("mbtestcd").isin(*DETECTION_TESTS))


def _identification_rows(mb: DataFrame) -> DataFrame:
    return mb.filter((F.col("mbtstdtl") == "IDENTIFICATION")
                     & F.col("mbstresc").isin(*IDENTIFIED_ORGANISMS.values()))


# Results are aggregated as integer codes (hash-aggregatable) and labelled afterwards.
DETECTION_COLUMNS = [f"cov_det_{t.lower()}" for t in DETECTION_TESTS]
IDENTIFICATION_COLUMNS = [f"cov_id_{name}" for name in sorted(IDENTIFIED_ORGANISMS)]


def _detection_aggs(cond=None):
    code = _detection_code()
    return [F.max(F.when((F.col("mbtestcd") == t) if cond is None else cond & (F.col("mbtestcd") == t),
                         code)).alias(c) for t, c in zip(DETECTION_TESTS, DETECTION_COLUMNS)]


def _identification_aggs(cond=None):
    out = []
    for name, col in zip(sorted(IDENTIFIED_ORGANISMS), IDENTIFICATION_COLUMNS):
        hit = F.col("mbstresc") == IDENTIFIED_ORGANISMS[name]
        out.append(F.max(F.when(hit if cond is None else cond & hit, F.lit(1))).alias(col))
    return out


def _positive_label(code):
    return F.when(code == 1, F.lit("POSITIVE"))


def virus_detection(mb: DataFrame) -> DataFrame:
    """Best detection result per subject for CRONAVIR and SARSCOV2."""
    codes = _detection_rows(mb).groupBy("usubjid").agg(*_detection_aggs())
    return codes.select("usubjid", *[_detection_label(F.col(c)).alias(c) for c in DETECTION_COLUMNS])


def virus_identification(mb: DataFrame) -> DataFrame:
    """POSITIVE when an identified organism is SARS-CoV-2 or a coronavirus."""
    codes = _identification_rows(mb).groupBy("usubjid").agg(*_identification_aggs())
    return codes.select("usubjid",
                        *[_positive_label(F.col(c)).alias(c) for c in IDENTIFICATION_COLUMNS])


def microbiology_block(mb: DataFrame) -> DataFrame:
    """Detection and identification results plus an overall result.

    The full outer merge of the two parts is fused into one aggregate over
    the union of their rows; a part's columns stay null for subjects that
    only occur in the other part.
    """
    det = (F.col("mbtstdtl") == "DETECTION") & F.col("mbtestcd").isin(*DETECTION_TESTS)
    ident = ((F.col("mbtstdtl") == "IDENTIFICATION")
             & F.col("mbstresc").isin(*IDENTIFIED_ORGANISMS.values()))
    codes = (mb.filter(det | ident).groupBy("usubjid")
             .agg(*_detection_aggs(det), *_identification_aggs(ident)))
    labelled = codes.select(
        "usubjid", *[_detection_label(F.col(c)).alias(c) for c in DETECTION_COLUMNS],
        *[_positive_label(F.col(c)).alias(c) for c in IDENTIFICATION_COLUMNS])
    parts = DETECTION_COLUMNS + IDENTIFICATION_COLUMNS
    positive = composite_flag([F.col(c) == "POSITIVE" for c in parts])
    overall = F.when(positive, F.lit("POSITIVE")).when(~positive, F.lit("NEGATIVE"))
    return labelled.select("usubjid", *parts, overall.alias("cov_det_id"))


_DETECTION_SQL = """
  SELECT usubjid,
         CASE max(CASE WHEN mbtestcd = 'CRONAVIR' THEN v END)
              WHEN 2 THEN 'POSITIVE' WHEN 1 THEN 'NEGATIVE' END AS cov_det_cronavir,
         CASE max(CASE WHEN mbtestcd = 'SARSCOV2' THEN v END)
              WHEN 2 THEN 'POSITIVE' WHEN 1 THEN 'NEGATIVE' END AS cov_det_sarscov2
  FROM (SELECT usubjid, mbtestcd,
               CASE WHEN mbstresc = 'POSITIVE' THEN 2
                    WHEN mbstresc IN ('NEGATIVE', 'NO') THEN 1 END AS v
        FROM microbiology
        WHERE mbtstdtl = 'DETECTION' AND mbtestcd IN ('CRONAVIR', 'SARSCOV2'))
  GROUP BY usubjid
"""

_IDENTIFICATION_SQL = """
  SELECT usubjid,
         CASE WHEN bool_or(mbstresc = 'CORONAVIRIDAE') THEN 'POSITIVE' END AS cov_id_cronavir,
         CASE WHEN bool_or(mbstresc = 'SEVERE ACUTE RESPIRATORY SYNDROME CORONAVIRUS 2')
              THEN 'POSITIVE' END AS cov_id_sarscov2
  FROM microbiology
  WHERE mbtstdtl = 'IDENTIFICATION'
    AND mbstresc IN ('CORONAVIRIDAE', 'SEVERE ACUTE RESPIRATORY SYNDROME CORONAVIRUS 2')
  GROUP BY usubjid
"""

# Reference SQL (DuckDB): best detection result per subject and test.
VIRUS_DETECTION_SQL = _DETECTION_SQL

# Reference SQL (DuckDB): identified coronavirus organisms per subject.
VIRUS_IDENTIFICATION_SQL = _IDENTIFICATION_SQL

# Reference SQL (DuckDB): detection and identification merged, with the overall result.
MICROBIOLOGY_BLOCK_SQL = f"""
WITH det AS ({_DETECTION_SQL}), ident AS ({_IDENTIFICATION_SQL}),
m AS (
  SELECT COALESCE(det.usubjid, ident.usubjid) AS usubjid, cov_det_cronavir, cov_det_sarscov2,
         cov_id_cronavir, cov_id_sarscov2
  FROM det FULL OUTER JOIN ident ON det.usubjid = ident.usubjid)
SELECT *,
       CASE WHEN 'POSITIVE' IN (cov_det_cronavir, cov_det_sarscov2, cov_id_cronavir, cov_id_sarscov2)
                 THEN 'POSITIVE'
            WHEN COALESCE(cov_det_cronavir, cov_det_sarscov2, cov_id_cronavir, cov_id_sarscov2) IS NULL
                 THEN NULL
            ELSE 'NEGATIVE' END AS cov_det_id
FROM m
"""
