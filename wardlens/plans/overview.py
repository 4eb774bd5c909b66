"""Queries for the hospital overview charts."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.reports import overview
from wardlens.sources.hospital import Hospital
from wardlens.sources.storage import new_scratch_path, write_json_records


def drug_type_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and share of each drug type across all drug orders."""
    return overview.compute_drug_type_shares(Hospital(spark, folder).prescriptions)


def patient_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weighted patient flow links from admission type through the ICU to the outcome."""
    hospital = Hospital(spark, folder)
    return overview.compute_patient_flow(
        hospital.admissions, hospital.icustays, hospital.patients
    )


def caregiver_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Compute procedure time per caregiver role and admitting diagnosis, round-tripped through JSON."""
    hospital = Hospital(spark, folder)
    workload = overview.compute_caregiver_workload(
        hospital.procedureevents, hospital.d_codes, hospital.admissions
    )
    return write_json_records(workload, new_scratch_path(spark, "workload"), "records")


def event_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Build a single event log of admissions, discharges, deaths, ICU transfers and procedures."""
    hospital = Hospital(spark, folder)
    return overview.build_labelled_timeline(
        hospital.admissions, hospital.icustays, hospital.procedureevents
    )


def top_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent admitting diagnoses."""
    return overview.top_diagnoses(Hospital(spark, folder).admissions)
