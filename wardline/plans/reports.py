"""Epidemiological summaries over the per-subject blocks.

Each report is one or two grouped aggregates over subject-level rows; the
grouping keys are low-cardinality (weeks, bands, outcomes, variables), so the
map-side partial aggregation leaves little to shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.text import study_of



def _one():
    return F.lit(1)


def _with_outcome(df: DataFrame, outcomes: DataFrame) -> DataFrame:
    return df.join(outcomes.select("usubjid", "outcome"), "usubjid", "left")


def _prevalence(df: DataFrame, groups: list[str], share: str = "prevalence") -> DataFrame:
    return (df.groupBy(*groups)
            .agg(F.count(_one()).alias("n_answered"), F.count_if(F.col("value")).alias("n_yes"))
            .withColumn(share, F.col("n_yes") / F.col("n_answered")))


def _quantile(col: str, p: float):
    return F.percentile(F.col(col), p)


def weekly_admissions_by_country(spine: DataFrame) -> DataFrame:
    """Admitted subjects per epidemiological week and country (epidemic curve)."""
    return (spine.filter(F.col("year_epiweek_admit").isNotNull())
            .groupBy(F.col("year_epiweek_admit").alias("year_epiweek"), "country")
            .agg(F.count(_one()).alias("n_subjects")))


def outcome_by_age_band_sex(spine: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Subjects per ten-year age band, sex and outcome."""
    return (_with_outcome(spine, outcomes).groupBy("slider_agegp10", "sex", "outcome")
            .agg(F.count(_one()).alias("n_subjects")))


def case_fatality_by_epi_week(spine: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Deaths among subjects with a death or discharge outcome, per admission week."""
    rows = (spine.filter(F.col("year_epiweek_admit").isNotNull())
            .join(outcomes.select("usubjid", "outcome"), "usubjid", "inner"))
    out = rows.groupBy(F.col("year_epiweek_admit").alias("year_epiweek")).agg(
        F.count(_one()).alias("n_subjects"),
        F.count_if(F.col("outcome") == "death").alias("n_death"),
        F.count_if(F.col("outcome") == "discharge").alias("n_discharge"))
    closed = F.col("n_death") + F.col("n_discharge")
    return out.withColumn("cfr", F.when(closed > 0, F.col("n_death") / closed))


def icu_rate_by_income_group(spine: DataFrame, icu: DataFrame) -> DataFrame:
    """Share of subjects who ever entered intensive care, per income group."""
    rows = spine.select("usubjid", "income").join(icu.select("usubjid", "ever_icu"), "usubjid",
                                                  "left")
    out = rows.groupBy("income").agg(
        F.count(_one()).alias("n_subjects"), F.count_if(F.col("ever_icu")).alias("n_icu"),
        F.count_if(~F.col("ever_icu")).alias("n_no_icu"))
    return out.withColumn("icu_share", F.col("n_icu") / F.col("n_subjects"))


def standardised_mortality_by_country(spine: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Deaths per country against those expected from the age bands and sexes of its patients.

    The expected risk is the share of deaths among all closed cases of the same
    band and sex. Subjects are first counted per country, band and sex.
    """
    closed = outcomes.where(F.col("outcome").isin("death", "discharge"))
    cells = (spine.where(F.col("sex").isNotNull() & F.col("slider_agegp10").isNotNull())
             .join(closed.select("usubjid", "outcome"), "usubjid").groupBy("country", "slider_agegp10", "sex")
             .agg(F.count(_one()).alias("n_subjects"), F.count_if(F.col("outcome") == "death").alias("n_deaths")))
    everywhere = Window.partitionBy("slider_agegp10", "sex")
    risk = F.sum("n_deaths").over(everywhere) / F.sum("n_subjects").over(everywhere)
    out = cells.withColumn("expected", F.col("n_subjects") * risk).groupBy("country").agg(
        F.sum("n_subjects").alias("n_subjects"), F.sum("n_deaths").alias("n_deaths"),
        F.sum("expected").alias("expected_deaths"))
    return out.withColumn("smr", F.when(F.col("expected_deaths") > 0, F.col("n_deaths") / F.col("expected_deaths")))


def symptom_cooccurrence(matrix: DataFrame) -> DataFrame:
    """Joint answers and phi coefficient of each pair of symptom columns answered by the same subjects.

    Each task multiplies the answers of its subjects into one table of counts
    per pair, so no row per subject and pair is ever made.
    """
    names = sorted(c for c in matrix.columns if c != "usubjid")
    counts = ["n_both", "n_only_a", "n_only_b", "n_neither"]
    first, second = np.triu_indices(len(names), k=1)

    def count_pairs(batches):
        total = np.zeros((4, len(first)), dtype="int64")
        for batch in batches:
            answers = batch.to_numpy()
            yes, no = (answers == 1).astype("float64"), (answers == 0).astype("float64")
            for i, (a, b) in enumerate([(yes, yes), (yes, no), (no, yes), (no, no)]):
                total[i] += (a.T @ b)[first, second].astype("int64")
        met = total.sum(axis=0) > 0
        labels = np.array(names, dtype=object)
        yield pd.DataFrame({"symptom_a": labels[first[met]], "symptom_b": labels[second[met]],
                            **dict(zip(counts, total[:, met]))})

    schema = "symptom_a string, symptom_b string, " + ", ".join(f"{c} bigint" for c in counts)
    answers = matrix.select(*[F.coalesce(F.col(f"`{c}`").cast("tinyint"), F.lit(-1).cast("tinyint")).alias(f"c{i}")
                              for i, c in enumerate(names)])
    pairs = answers.mapInPandas(count_pairs, schema) if names else matrix.sparkSession.createDataFrame([], schema)
    pairs = pairs.groupBy("symptom_a", "symptom_b").agg(*[F.sum(c).alias(c) for c in counts])
    both, only_a, only_b, neither = (F.col(c).cast("double") for c in counts)
    margins = (both + only_a) * (only_b + neither) * (both + only_b) * (only_a + neither)
    return pairs.withColumn("phi", F.when(margins > 0, (both * neither - only_a * only_b) / F.sqrt(margins)))


def symptom_prevalence_by_age_band(flags: DataFrame, spine: DataFrame) -> DataFrame:
    """Prevalence of each common admission symptom per ten-year age band."""
    rows = flags.join(spine.select("usubjid", "slider_agegp10"), "usubjid", "inner")
    return _prevalence(rows, ["variable", "slider_agegp10"])


def comorbidity_prevalence_by_outcome(flags: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Prevalence of each common comorbidity per outcome."""
    return _prevalence(_with_outcome(flags, outcomes), ["variable", "outcome"])


def treatment_use_by_icu_status(flags: DataFrame, icu: DataFrame) -> DataFrame:
    """Use of each common treatment among ICU and non-ICU subjects."""
    rows = flags.join(icu.select("usubjid", "ever_icu"), "usubjid", "left")
    return _prevalence(rows, ["variable", "ever_icu"], share="share")


def lab_medians_by_outcome(lab_long: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Quartiles of each admission laboratory value per outcome."""
    rows = _with_outcome(lab_long.filter(F.col("value").isNotNull()), outcomes)
    q = F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    out = rows.groupBy("variable", "outcome").agg(F.count(_one()).alias("n_values"), q.alias("_q"))
    return out.select("variable", "outcome", "n_values", F.col("_q")[0].alias("q1"),
                      F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def onset_to_admission_days(onset: DataFrame) -> DataFrame:
    """Subjects per symptom onset study day."""
    return onset.groupBy("date_onset").agg(F.count(_one()).alias("n_subjects"))


def icu_stay_length_summary(icu: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Recorded ICU stay length per outcome: subjects, mean and median days."""
    stays = (icu.filter(F.col("ever_icu") & F.col("hostdy").isNotNull() & F.col("hoendy").isNotNull())
             .select("usubjid", (F.col("hoendy") - F.col("hostdy")).cast("double").alias("icu_days")))
    return (_with_outcome(stays, outcomes).groupBy("outcome")
            .agg(F.count(_one()).alias("n_subjects"), F.avg("icu_days").alias("mean_icu_days"),
                 _quantile("icu_days", 0.5).alias("median_icu_days")))


def ventilation_duration_by_outcome(durations: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Median invasive and non-invasive ventilation duration per outcome."""
    return (_with_outcome(durations, outcomes).groupBy("outcome")
            .agg(F.count("dur_imv").alias("n_imv"), _quantile("dur_imv", 0.5).alias("median_imv"),
                 F.count("dur_niv").alias("n_niv"), _quantile("dur_niv", 0.5).alias("median_niv")))


def approx_lab_quantiles_by_study(lab_long: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per study and laboratory test.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1 / ``accuracy``), so memory does not grow with the group's size.
    """
    rows = lab_long.filter(F.col("value").isNotNull())
    q = F.percentile_approx(F.col("value"), [0.05, 0.5, 0.95], accuracy)
    out = rows.groupBy(study_of("usubjid").alias("study"), "variable").agg(
        F.count(_one()).alias("n_values"), q.alias("_q"))
    return out.select("study", "variable", "n_values", *[
        F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p05", "p50", "p95"])])


def approx_distinct_subjects_per_term(treat: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Exact rows and approximate distinct subjects per harmonised treatment.

    HyperLogLog sketches of 2 ** ``sketch_bits`` cells are merged map-side, so a subject
    holding many rows costs no more than any other. Small groups are counted exactly.
    """
    return treat.groupBy("treatment").agg(
        F.count(_one()).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("usubjid", F.lit(sketch_bits))).alias("n_subjects_approx"))


def _reference_sql() -> dict[str, str]:
    from wardline.plans.demographics import SPINE_SQL, _BAND10_SQL, _WEEK_SQL
    from wardline.plans.encounters import OUTCOME_BLOCK_SQL
    from wardline.plans.measurements import LABORATORY_BLOCK_SQL
    labs = ("alt", "aptt", "ast", "bili", "crp", "lym", "neut", "pt", "urean", "wbc")
    lab_long = "\nUNION ALL\n".join(
        f"SELECT usubjid, 'lab_{c}' AS variable, lab_{c} AS value FROM lb" for c in labs)
    return {
        "outcome_by_age_band_sex": f"""
WITH s AS ({SPINE_SQL}), o AS ({OUTCOME_BLOCK_SQL})
SELECT {_BAND10_SQL} AS slider_agegp10, s.sex, o.outcome, count(*) AS n_subjects
FROM s LEFT JOIN o USING (usubjid) GROUP BY 1, 2, 3
""",
        "case_fatality_by_epi_week": f"""
WITH s AS ({SPINE_SQL}), o AS ({OUTCOME_BLOCK_SQL})
SELECT {_WEEK_SQL} AS year_epiweek, count(*) AS n_subjects,
       count(*) FILTER (WHERE outcome = 'death') AS n_death,
       count(*) FILTER (WHERE outcome = 'discharge') AS n_discharge,
       CASE WHEN count(*) FILTER (WHERE outcome IN ('death', 'discharge')) > 0 THEN
            count(*) FILTER (WHERE outcome = 'death')
            / count(*) FILTER (WHERE outcome IN ('death', 'discharge')) END AS cfr
FROM s JOIN o USING (usubjid) WHERE admit_date IS NOT NULL GROUP BY 1
""",
        "lab_missingness_profile": f"""
WITH s AS ({SPINE_SQL}), lb AS ({LABORATORY_BLOCK_SQL}),
w AS (SELECT s.usubjid, {", ".join(f"lb.lab_{c}" for c in labs)} FROM s LEFT JOIN lb USING (usubjid))
""" + "\nUNION ALL\n".join(
            f"SELECT 'lab_{c}' AS variable, count(*) AS n_rows, count(*) FILTER (WHERE lab_{c} IS NULL) "
            f"AS n_null, count(*) FILTER (WHERE lab_{c} IS NULL) / count(*) AS null_share FROM w"
            for c in labs),
        "lab_values_long": f"WITH lb AS ({LABORATORY_BLOCK_SQL})\n{lab_long}",
        "lab_medians_by_outcome": f"""
WITH lb AS ({LABORATORY_BLOCK_SQL}), o AS ({OUTCOME_BLOCK_SQL}),
v AS ({lab_long})
SELECT v.variable, o.outcome, count(*) AS n_values,
       quantile_cont(v.value, 0.25) AS q1, quantile_cont(v.value, 0.5) AS median,
       quantile_cont(v.value, 0.75) AS q3
FROM v LEFT JOIN o USING (usubjid) WHERE v.value IS NOT NULL GROUP BY 1, 2
""",
    }


_SQL = _reference_sql()

# Reference SQL (DuckDB): subjects per ten-year band, sex and outcome.
OUTCOME_BY_AGE_BAND_SEX_SQL = _SQL["outcome_by_age_band_sex"]
# Reference SQL (DuckDB): case fatality per admission week.
CASE_FATALITY_BY_EPI_WEEK_SQL = _SQL["case_fatality_by_epi_week"]
# Reference SQL (DuckDB): missing share of each laboratory column over the spine.
LAB_MISSINGNESS_PROFILE_SQL = _SQL["lab_missingness_profile"]
# Reference SQL (DuckDB): laboratory block unpivoted, nulls kept.
LAB_VALUES_LONG_SQL = _SQL["lab_values_long"]
# Reference SQL (DuckDB): quartiles of laboratory values per outcome.
LAB_MEDIANS_BY_OUTCOME_SQL = _SQL["lab_medians_by_outcome"]
