"""The wide patient table, its preprocessing and the pruned analysis table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.dates import admission_date
from wardline.operators.cleaning import (cap_age, ensure_columns, null_implausible_resp,
                                         null_negative, project)
from wardline.operators.derive import (age_bands, body_mass_index, calendar_fields, composite_flag,
                                       embargo_flag, epi_week_fields, nutrition_status)
from wardline.operators.joins import assemble_wide
from wardline.operators.ranking import columns_with_prefix, trim_outliers_and_tail
from wardline.operators.reshape import null_counts, sparse_flag
from wardline.plans.vocabulary import DATA_PULL_DATE, EMBARGO_DAYS

UPPER_RESPIRATORY_INPUTS = ("symptoms_upper_respiratory_tract_symptoms", "symptoms_sore_throat",
                            "symptoms_runny_nose", "symptoms_ear_pain")
SLIDER_RENAMES = {"ever_icu": "slider_icu_ever", "country": "slider_country", "sex": "slider_sex",
                  "symptomatic": "slider_symptomatic"}
TRIM_PREFIXES = ("vs_", "lab_")
TAIL_PREFIXES = ("t_", "dur_")
SPARSE_PREFIXES = ("symptoms_", "comorbid_", "treat_")
ICU_SPARSE_PREFIX = "icu_treat"


def patient_table(demographics: DataFrame, blocks: list[DataFrame]) -> DataFrame:
    """Demographics left-joined to the feature blocks, in the given order.

    Every block is keyed by subject; the pregnancy block may repeat a
    subject, which repeats that subject's row.
    """
    return assemble_wide(demographics, blocks)


def outlier_stratum(age_col: str = "age"):
    """Age stratum for outlier bounds: 1 above 10 years, 0 up to 10, null unknown."""
    a = F.col(age_col)
    return F.when(a > 10, F.lit(1)).when(a <= 10, F.lit(0))


def preprocess_patient_table(patient: DataFrame, pull_date: str = DATA_PULL_DATE,
                             embargo_days: int = EMBARGO_DAYS,
                             approx_accuracy: int | None = None) -> DataFrame:
    """Derive the analysis variables on the patient table.

    Composite upper-respiratory symptom, age cap and bands, calendar and
    epidemiological-week fields, ``slider_*`` renames, negative durations
    and implausible respiratory rates nulled, outliers trimmed per age
    stratum (vs_*, lab_*) and above the overall 97.5% quantile (t_*, dur_*),
    then BMI and nutrition from the trimmed values, and the embargo flag.
    Both quantile steps come from one aggregate over the table, whose small
    result is inlined as literals.
    """
    df = ensure_columns(patient, {c: "boolean" for c in UPPER_RESPIRATORY_INPUTS})
    df = ensure_columns(df, {"vs_resp": "double", "vs_weight": "double", "vs_height": "double",
                             "vs_bmi": "double"})
    df = df.withColumns({
        "symptrcd_upper_respiratory_tract_symptoms": composite_flag(list(UPPER_RESPIRATORY_INPUTS)),
        "age": cap_age("age"),
    })
    df = age_bands(df, "age").withColumn("admit_date", admission_date("date_admit"))
    df = epi_week_fields(calendar_fields(df, "admit_date"), "admit_date")
    df = project(df, rename=SLIDER_RENAMES)
    df = null_implausible_resp(null_negative(df, TAIL_PREFIXES), "vs_resp", "age")
    df = df.withColumn("age_outlier", outlier_stratum("age"))
    df = trim_outliers_and_tail(df, TRIM_PREFIXES, "age_outlier", TAIL_PREFIXES,
                                approx_accuracy=approx_accuracy)
    df = body_mass_index(df)
    df = nutrition_status(df, "bmi_comb", "age")
    return embargo_flag(df, pull_date, embargo_days, "admit_date")


def sparse_columns(df: DataFrame, icu_flag: str = "slider_icu_ever") -> DataFrame:
    """Null counts of the prunable columns and whether each is dropped.

    symptoms_*, comorbid_* and treat_* are counted over all rows; icu_treat*
    over rows of subjects who entered intensive care.
    """
    general = columns_with_prefix(df, SPARSE_PREFIXES)
    icu_cols = columns_with_prefix(df, (ICU_SPARSE_PREFIX,))
    parts = [null_counts(df, general)]
    if icu_cols:
        where = F.col(icu_flag).eqNullSafe(True) if icu_flag in df.columns else F.lit(False)
        parts.append(null_counts(df, icu_cols, where))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("variable", "n_rows", "n_null",
                      sparse_flag(F.col("n_null"), F.col("n_rows")).alias("dropped"))


def analysis_table(preprocessed: DataFrame, icu_flag: str = "slider_icu_ever") -> DataFrame:
    """The preprocessed table without its mostly-empty feature columns."""
    dropped = [r["variable"] for r in sparse_columns(preprocessed, icu_flag)
               .filter("dropped").select("variable").collect()]
    return preprocessed.drop(*dropped)
