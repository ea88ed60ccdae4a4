"""What differs between two data pulls: feature columns and patients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.ranking import term_counts
from wardline.plans.study import Study
from wardline.plans.symptoms import history_rows, symptom_row_condition
from wardline.plans.vocabulary import TREATMENT_EXCLUDED


def feature_counts(study: Study) -> DataFrame:
    """Rows behind each possible comorbid_*, symptoms_* and treat_* column, with the minimum it must reach."""
    run = study.run
    treatments = study.treatments.where(F.col("treatment").isNotNull() & ~F.col("treatment").isin(*TREATMENT_EXCLUDED))
    families = [("comorbid_", history_rows(study.clinical_terms), "saterm", run.comorbidity_minimum),
                ("symptoms_", study.clinical_terms_fup.where(symptom_row_condition()), "saterm", run.symptom_minimum),
                ("treat_", treatments, "treatment", run.treatment_minimum)]
    counts = [term_counts(rows, term).select(F.concat(F.lit(prefix), F.col(term)).alias("variable"), "n",
                                             F.lit(minimum).alias("minimum"))
              for prefix, rows, term, minimum in families]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def feature_column_drift(before: Study, after: Study) -> DataFrame:
    """Feature columns that exist in at least one pull: ``added``, ``lost`` or ``kept`` in the later one."""
    both = feature_counts(before).withColumnRenamed("n", "n_before").join(
        feature_counts(after).withColumnRenamed("n", "n_after"), ["variable", "minimum"], "full")
    counted = both.fillna(0, ["n_before", "n_after"])
    was, is_now = (F.col(c) >= F.col("minimum") for c in ("n_before", "n_after"))
    status = F.when(was & is_now, "kept").when(is_now, "added").when(was, "lost")
    return counted.select("variable", "n_before", "n_after", status.alias("status")).where(F.col("status").isNotNull())


def patient_status(study: Study) -> DataFrame:
    """One row per spine subject with its main results as text."""
    parts = [study.microbiology_block.select("usubjid", "cov_det_id"), study.symptomatic_status,
             study.any_oxygen_flag, study.icu_admission_block.select("usubjid", "ever_icu"),
             study.outcome_block.select("usubjid", "outcome")]
    rows = study.embargo_flags.select("usubjid", "embargo_length")
    for part in parts:
        rows = rows.join(part, "usubjid", "left")
    return rows.select("usubjid", *[F.col(c).cast("string").alias(c) for c in rows.columns if c != "usubjid"])


def snapshot_changes(before: Study, after: Study) -> DataFrame:
    """Subjects added or removed between two pulls, and each result that changed for the others."""
    old, new = patient_status(before), patient_status(after)
    fields = [c for c in old.columns if c != "usubjid"]
    pairs = old.select("usubjid", F.struct("usubjid", *fields).alias("old")).join(
        new.select("usubjid", F.struct("usubjid", *fields).alias("new")), "usubjid", "full")
    in_both = F.col("old").isNotNull() & F.col("new").isNotNull()
    change = lambda name: F.struct(F.lit(name).alias("field"), F.col("old")[name].alias("old_value"),
                                   F.col("new")[name].alias("new_value"))
    changes = F.when(in_both, F.array(*map(change, fields))).otherwise(F.array(change("usubjid")))
    return pairs.select("usubjid", F.inline(changes)).where(~F.col("old_value").eqNullSafe(F.col("new_value")))
