"""All ten cohort reports for one diagnosis, as one resumable job."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from wardlens.cohorts import SEPSIS
from wardlens.operators.scaling import columns_of_type
from wardlens.operators.summaries import union_all
from wardlens.reports import cohort
from wardlens.session import run_concurrently
from wardlens.sources.hospital import Hospital
from wardlens.sources.storage import (
    is_write_complete,
    build_partition_path,
    write_table,
)

# Each report, and the tables that it takes in the order of its arguments.
REPORTS: dict[Callable[..., DataFrame], list[str]] = {
    cohort.demographics: ["patients", "admissions"],
    cohort.insurance_mix: ["admissions"],
    cohort.comorbid_patients: ["patients", "admissions", "diagnoses_icd"],
    cohort.top_medications: ["prescriptions", "admissions"],
    cohort.stay_distribution: ["icustays", "admissions"],
    cohort.readmission_rate: ["patients", "admissions"],
    cohort.top_lab_tests: ["labevents", "d_codes", "admissions"],
    cohort.procedure_rate: ["admissions", "procedures_icd", "d_codes"],
    cohort.top_procedures: ["procedures_icd", "d_codes", "admissions"],
    cohort.stay_medication_correlation: ["icustays", "admissions", "prescriptions"],
}

REQUIRED_COLUMNS = {
    "patients": ["subject_id", "gender", "dob", "dod"],
    "admissions": ["hadm_id", "subject_id", "diagnosis", "ethnicity", "insurance"],
    "icustays": ["icustay_id", "hadm_id", "los"],
    "prescriptions": ["hadm_id", "drug_name_generic"],
    "labevents": ["hadm_id", "itemid"],
    "diagnoses_icd": ["subject_id", "icd9_code"],
    "procedures_icd": ["hadm_id", "icd9_code"],
    "d_codes": ["kind", "itemid", "icd9_code", "label"],
}


def run_cohort_reports(
    spark: SparkSession, input_folder: str, output_folder: str, diagnosis: str = SEPSIS
) -> dict[str, DataFrame]:
    """Store each report under ``diagnosis=<diagnosis>/<report>`` and return the stored tables.

    Inputs are checked before anything is written. Reports that an earlier run finished in this
    folder are kept, so fresh data calls for a fresh folder.
    """
    hospital = Hospital(spark, input_folder)
    hospital.require(REQUIRED_COLUMNS)
    folder = build_partition_path(output_folder, "diagnosis", diagnosis)

    def store(report: Callable[..., DataFrame]) -> tuple[str, DataFrame]:
        name = report.__name__
        if is_write_complete(spark, f"{folder}/{name}"):
            return name, spark.read.parquet(f"{folder}/{name}")
        rows = report(*map(hospital.table, REPORTS[report]), diagnosis=diagnosis)
        return name, write_table(rows, folder, name)

    return dict(run_concurrently(spark, store, REPORTS))


def reports_to_long_format(reports: Mapping[str, DataFrame]) -> DataFrame:
    """All reports in one long table: a row per number, with up to two group labels."""

    def cells(name: str, report: DataFrame) -> DataFrame:
        groups = [
            *map(F.col, columns_of_type(report, StringType)),
            F.lit(None),
            F.lit(None),
        ]
        labels = [F.lit(name).alias("report")]
        labels += [
            groups[place].cast("string").alias(f"group_{place + 1}")
            for place in range(2)
        ]
        amounts = [
            F.col(c).cast("double").alias(c)
            for c in columns_of_type(report, NumericType)
        ]
        return report.unpivot(labels, amounts, "measure", "amount")

    return union_all(cells(name, report) for name, report in reports.items())
