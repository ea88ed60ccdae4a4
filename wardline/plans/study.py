"""A study snapshot: its tables and the shared stages built from them.

``Study`` reads each table once with its declared schema and builds each
shared stage once (the harmonised symptom and treatment tables, the ICU
block, the patient table), materialising the ones with several consumers so
that every consumer reads the same written data.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.derive import age_band_columns, embargo_expr, epi_week_columns
from wardline.operators.cleaning import cap_age
from wardline.functions.dates import admission_date
from wardline.plans import demographics as dm_plan
from wardline.plans import encounters as ho_plan
from wardline.plans import measurements as ms_plan
from wardline.plans import microbiology as mb_plan
from wardline.plans import patient as pt_plan
from wardline.plans import symptoms as sa_plan
from wardline.plans import treatments as in_plan
from wardline.plans.vocabulary import (COMORBIDITY_MINIMUM, DATA_PULL_DATE, EMBARGO_DAYS, SYMPTOM_MINIMUM,
                                       TREATMENT_MINIMUM)
from wardline.session import materialise, path_exists, work_path
from wardline.sources.schemas import DOMAIN_SCHEMAS
from wardline.sources.tables import (read_csv_table, read_current, read_table, source_state, table_path,
                                     write_stage)


@dataclass(frozen=True)
class RunParameters:
    """What changes from one run to the next, given once for the whole run.

    With ``exported_before`` (a date) only records exported before midnight UTC
    of that day are read. With ``exports`` the domain tables come from headed
    CSV exports ``<exports>/<table>.csv`` instead of the snapshot folder.
    ``multi_line`` tells whether their cells hold line breaks; left out, each
    export is searched for them.
    """

    pull_date: str = DATA_PULL_DATE
    embargo_days: int = EMBARGO_DAYS
    comorbidity_minimum: int = COMORBIDITY_MINIMUM
    symptom_minimum: int = SYMPTOM_MINIMUM
    treatment_minimum: int = TREATMENT_MINIMUM
    exported_before: str | None = None
    exports: str | None = None
    multi_line: bool | None = None


DEFAULT_RUN = RunParameters()


@cache
def code_state() -> str:
    """Digest of the modules that turn domain tables into stages."""
    digest = hashlib.sha256()
    for folder in ("functions", "operators", "plans", "sources"):
        for file in sorted(files("wardline").joinpath(folder).iterdir(), key=lambda f: f.name):
            if file.name.endswith(".py"):
                digest.update(file.name.encode() + file.read_bytes())
    return digest.hexdigest()


class Study:
    """Tables of one snapshot folder and the stages derived from them."""

    def __init__(self, spark: SparkSession, root: str, run: RunParameters = DEFAULT_RUN):
        self.spark = spark
        self.root = root
        self.run = run
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """The named table of this snapshot, read once with its declared schema."""
        if name not in self._tables:
            self._tables[name] = self._read(name)
        return self._tables[name]

    def _read(self, name: str) -> DataFrame:
        if name not in DOMAIN_SCHEMAS:
            return read_table(self.spark, self.root, name)
        if self.run.exports:
            return self._exported(read_csv_table(self.spark, f"{self.run.exports}/{name}.csv", name,
                                                 multi_line=self.run.multi_line))
        return self._exported(read_table(self.spark, self.root, name))

    def _exported(self, rows: DataFrame) -> DataFrame:
        """Only the records exported before this run's date, if it has one."""
        if self.run.exported_before is None:
            return rows
        midnight = F.lit(f"{self.run.exported_before}T00:00:00Z").cast("timestamp")
        return rows.where(F.col("extracted_at") < midnight)

    def _shared(self, name: str, table: str, build: Callable[[DataFrame], DataFrame],
                by_record: bool = False) -> DataFrame:
        """A stage built from one domain table, reused by later runs while its source files and the code are the same.

        With ``by_record`` every record is built on its own and keeps ``extracted_at``, so runs
        of different dates share one stage of all records and each reads its own part.
        """
        if self.run.exports:
            return materialise(build(self.table(table)), name)
        state = source_state(self.spark, [table_path(self.root, table)])
        key = repr((code_state(), table_path(self.root, table), state, None if by_record else self.run.exported_before))
        path = work_path(self.spark, "shared", f"{name}-{hashlib.sha256(key.encode()).hexdigest()[:24]}")
        if path_exists(self.spark, f"{path}/written/_SUCCESS"):
            stage = read_current(self.spark, path)
        else:
            source = read_table(self.spark, self.root, table) if by_record else self.table(table)
            stage = write_stage(build(source), path)
        return self._exported(stage) if by_record else stage

    # ---- lookups and spine ----------------------------------------------------
    @cached_property
    def country_lookup(self) -> DataFrame:
        """Display name, income group and region per ISO code."""
        return dm_plan.country_lookup(self.table("iso_countries"), self.table("country_income"))

    @cached_property
    def demographics_block(self) -> DataFrame:
        """The demographic spine: subjects recorded once."""
        return dm_plan.demographics_block(self.table("demographics"), self.country_lookup)

    @cached_property
    def spine(self) -> DataFrame:
        """Demographics block with capped age, bands, admission date and epi week."""
        d = self.demographics_block.withColumn("age", cap_age("age"))
        d = d.withColumns(age_band_columns("age"))
        d = d.withColumn("admit_date", admission_date("date_admit"))
        return d.withColumns(epi_week_columns("admit_date"))

    # ---- blocks -------------------------------------------------------------
    @cached_property
    def microbiology_block(self) -> DataFrame:
        """Detection and identification results per subject."""
        return mb_plan.microbiology_block(self.table("microbiology"))

    @cached_property
    def pregnancy_flags(self) -> DataFrame:
        """Pregnancy indicator records."""
        return ms_plan.pregnancy_flags(self.table("pregnancy"))

    @cached_property
    def vital_signs_latest(self) -> DataFrame:
        """Latest valid admission vital signs (written once; several consumers)."""
        return materialise(ms_plan.vital_signs_latest(self.table("vital_signs")),
                           "vital_signs_latest")

    @cached_property
    def vital_variables(self) -> list[str]:
        """The vital-sign variables that occur, for the wide block's columns."""
        rows = self.vital_signs_latest.select("variable").distinct().collect()
        return sorted(r[0] for r in rows)

    @cached_property
    def vital_signs_block(self) -> DataFrame:
        """Wide vs_* block."""
        return ms_plan.vital_signs_block(self.vital_signs_latest, self.vital_variables)

    @cached_property
    def laboratory_block(self) -> DataFrame:
        """Wide lab_* block."""
        return ms_plan.laboratory_block(self.table("lab_results"))

    @cached_property
    def outcome_block(self) -> DataFrame:
        """Harmonised outcome per subject."""
        return ho_plan.outcome_block(self.table("dispositions"))

    @cached_property
    def icu_admission_block(self) -> DataFrame:
        """Latest ICU answer per subject (written once; several consumers)."""
        return materialise(ho_plan.icu_admission_block(self.table("encounters")),
                           "icu_admission_block")

    @cached_property
    def embargo_flags(self) -> DataFrame:
        """Whether admission falls within the embargo period before the pull date."""
        embargo = embargo_expr("admit_date", self.run.pull_date, self.run.embargo_days)
        return self.spine.select("usubjid", "admit_date", embargo.alias("embargo_length"))

    @cached_property
    def followup_flags(self) -> DataFrame:
        """Subjects hospitalised according to their follow-up record."""
        return ho_plan.followup_hospitalised_flags(self.table("encounters"))

    # ---- symptoms and comorbidities --------------------------------------------
    @cached_property
    def clinical_terms(self) -> DataFrame:
        """Harmonised symptom and comorbidity answers (written once)."""
        return self._shared("clinical_terms", "symptom_history", sa_plan.harmonized_clinical_terms)

    @cached_property
    def clinical_terms_fup(self) -> DataFrame:
        """Harmonised answers with the follow-up flag attached."""
        return sa_plan.with_followup(self.clinical_terms, self.followup_flags)

    @cached_property
    def comorbidities(self) -> list[str]:
        """Common medical-history terms."""
        return sa_plan.common_comorbidities(self.clinical_terms, self.run.comorbidity_minimum)

    @cached_property
    def symptoms(self) -> list[str]:
        """Common admission symptom terms."""
        return sa_plan.common_symptoms(self.clinical_terms_fup, self.run.symptom_minimum)

    @cached_property
    def comorbidity_flags(self) -> DataFrame:
        """Long comorbidity answers of common terms."""
        return sa_plan.comorbidity_flags(self.clinical_terms, common=self.comorbidities)

    @cached_property
    def symptom_flags(self) -> DataFrame:
        """Long admission-symptom answers of common terms."""
        return sa_plan.symptom_flags(self.clinical_terms_fup, common=self.symptoms)

    @cached_property
    def comorbidity_matrix(self) -> DataFrame:
        """Wide comorbid_* block."""
        return sa_plan.comorbidity_matrix(self.clinical_terms, common=self.comorbidities)

    @cached_property
    def symptom_block(self) -> DataFrame:
        """Onset, diagnosis, symptomatic status and symptoms_* per subject."""
        return sa_plan.symptom_block(self.clinical_terms_fup, common=self.symptoms)

    @cached_property
    def symptomatic_status(self) -> DataFrame:
        """Whether any admission symptom was present."""
        return sa_plan.symptomatic_status(self.clinical_terms)

    # ---- treatments ---------------------------------------------------------
    @cached_property
    def treatments(self) -> DataFrame:
        """Harmonised treatment records (written once)."""
        dated = self._shared("treatments", "interventions", by_record=True,
                             build=lambda rows: in_plan.harmonized_treatments(rows, keep=["extracted_at"]))
        return dated.drop("extracted_at")

    @cached_property
    def common_treatments(self) -> list[str]:
        """Common treatments for the treat_* matrix."""
        return in_plan.common_treatments(self.treatments, self.run.treatment_minimum)

    @cached_property
    def common_icu_treatments(self) -> list[str]:
        """Common dated treatments for the icu_treat_* matrix."""
        return in_plan.common_icu_treatments(self.treatments, self.run.treatment_minimum)

    @cached_property
    def treatment_flags(self) -> DataFrame:
        """Long answers of common treatments."""
        return in_plan.treatment_flags(self.treatments, common=self.common_treatments)

    @cached_property
    def treatment_block(self) -> DataFrame:
        """treat_* matrix, oxygen flags and ventilation durations per subject."""
        return in_plan.treatment_block(self.treatments, common=self.common_treatments)

    @cached_property
    def icu_treatment_block(self) -> DataFrame:
        """Wide icu_treat_* block."""
        return in_plan.icu_treatment_block(self.treatments, self.icu_admission_block,
                                           common=self.common_icu_treatments)

    @cached_property
    def any_oxygen_flag(self) -> DataFrame:
        """Whether oxygen or ventilatory support was given during the stay."""
        return in_plan.any_oxygen_flag(self.treatments)

    @cached_property
    def ventilation_duration(self) -> DataFrame:
        """First readable ventilation durations per subject."""
        return in_plan.ventilation_duration(self.treatments)

    # ---- assembled tables -----------------------------------------------------
    @cached_property
    def patient_rows(self) -> DataFrame:
        """Spine left-joined to all blocks."""
        blocks = [self.microbiology_block, self.comorbidity_matrix, self.pregnancy_flags,
                  self.symptom_block, self.treatment_block, self.icu_admission_block,
                  self.icu_treatment_block, self.laboratory_block, self.vital_signs_block,
                  self.outcome_block]
        return pt_plan.patient_table(self.demographics_block, blocks)

    @cached_property
    def patient_table(self) -> DataFrame:
        """The patient rows, written once for several consumers."""
        return materialise(self.patient_rows, "patient_table")

    @cached_property
    def preprocessed(self) -> DataFrame:
        """Patient table with derived variables and trimming."""
        return pt_plan.preprocess_patient_table(self.patient_table, self.run.pull_date, self.run.embargo_days)

    @cached_property
    def analysis_table(self) -> DataFrame:
        """Preprocessed table without mostly-empty feature columns."""
        return pt_plan.analysis_table(self.preprocessed)

    # ---- per-subject measurement values -----------------------------------------
    @cached_property
    def measurement_values(self) -> DataFrame:
        """Non-null vital-sign and laboratory values of spine subjects, with stratum."""
        labs = ms_plan.lab_values_long(self.laboratory_block).filter(F.col("value").isNotNull())
        values = self.vital_signs_latest.unionByName(labs)
        strata = self.spine.select("usubjid", pt_plan.outlier_stratum("age").alias("age_outlier"))
        return values.join(strata, "usubjid", "inner")
