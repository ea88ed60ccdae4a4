"""Every feature of every patient in long form."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.plans.measurements import pregnancy_flags
from wardline.plans.study import Study
from wardline.plans.symptoms import clinical_diagnosis_flag, symptom_onset_day
from wardline.plans.treatments import day1_oxygen_flag, icu_treatment_flags


def _cell(variable, value, dtype: T.DataType):
    text = isinstance(dtype, T.StringType)
    return F.struct(variable.alias("variable"),
                    (F.lit(None) if text else value).cast("double").alias("number"),
                    (value if text else F.lit(None)).cast("string").alias("text"))


def wide_features(block: DataFrame) -> DataFrame:
    """One row per subject and column of a block: numbers and booleans as ``number``, text as ``text``."""
    cells = [_cell(F.lit(f.name), F.col(f"`{f.name}`"), f.dataType) for f in block.schema if f.name != "usubjid"]
    return block.select("usubjid", F.inline(F.array(*cells)))


def long_features(flags: DataFrame) -> DataFrame:
    """The same shape from rows of subject, variable and value."""
    return flags.select("usubjid", F.inline(F.array(_cell(F.col("variable"), F.col("value"),
                                                          flags.schema["value"].dataType))))


def patient_features(study: Study) -> DataFrame:
    """One row per spine subject and non-null feature of all blocks."""
    pregnancy = pregnancy_flags(study.table("pregnancy"), collapse=True)
    icu_treatments = icu_treatment_flags(study.treatments, study.icu_admission_block,
                                         common=study.common_icu_treatments)
    blocks = [study.demographics_block, study.microbiology_block, study.outcome_block, study.icu_admission_block,
              study.laboratory_block, symptom_onset_day(study.clinical_terms),
              clinical_diagnosis_flag(study.clinical_terms), study.symptomatic_status, study.any_oxygen_flag,
              day1_oxygen_flag(study.treatments), study.ventilation_duration,
              study.embargo_flags.select("usubjid", "embargo_length"),
              pregnancy.select("usubjid", F.col("comorbid_pregnancy").alias("pregnancy"))]
    flags = [study.comorbidity_flags, study.symptom_flags, study.treatment_flags, icu_treatments,
             study.vital_signs_latest]
    features = reduce(DataFrame.unionByName, [*map(wide_features, blocks), *map(long_features, flags)])
    known = features.where(F.col("number").isNotNull() | F.col("text").isNotNull())
    # The spine has each subject once. Spark would repeat a semi join, and the spine with it, for every block.
    return known.join(study.demographics_block.select("usubjid"), "usubjid")
