"""Refresh the six tables behind the hospital overview charts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.summaries import union_all
from wardlens.reports import overview
from wardlens.sources.hospital import Hospital
from wardlens.sources.storage import write_json_records, write_tables
from wardlens.survival.curves import compute_overall_survival_curve


def refresh_chart_tables(
    spark: SparkSession, input_folder: str, output_folder: str, censor_at: str
) -> dict[str, DataFrame]:
    """Overwrite the six chart tables and the workload JSON export, and return the written tables.

    ``censor_at`` is the censoring time, up to which deaths are known.
    """
    hospital = Hospital(spark, input_folder)
    admissions = hospital.admissions
    icustays = hospital.icustays
    patients = hospital.patients
    prescriptions = hospital.prescriptions
    procedures = hospital.procedureevents
    d_codes = hospital.d_codes
    charts = {
        "drug_type_shares": overview.compute_drug_type_shares(prescriptions),
        "patient_flow": overview.compute_patient_flow(admissions, icustays, patients),
        "survival_after_admission": compute_overall_survival_curve(
            admissions, patients, censor_at
        ),
        "caregiver_workload": overview.compute_caregiver_workload(
            procedures, d_codes, admissions
        ),
        "event_timeline": overview.build_labelled_timeline(
            admissions, icustays, procedures
        ),
        "top_diagnoses": overview.top_diagnoses(admissions),
    }
    tables = write_tables(charts, output_folder)
    sorted_workload = tables["caregiver_workload"].orderBy("label", "diagnosis")
    write_json_records(sorted_workload, output_folder, "caregiver_workload_json")
    return tables


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and a control total for reconciliation."""
    total_exprs = {
        "drug_type_shares": F.sum("count"),
        "patient_flow": F.sum("value"),
        "survival_after_admission": F.sum("events"),
        "caregiver_workload": F.sum("workload"),
        "event_timeline": F.count_distinct("subject_id"),
        "top_diagnoses": F.sum("count"),
    }
    return union_all(
        table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.coalesce(total_exprs[name], F.lit(0)).alias("total"),
        )
        for name, table in tables.items()
    )
