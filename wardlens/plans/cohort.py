"""Queries for the sepsis cohort, per-diagnosis reports and code-based cohorts."""

from pyspark.sql import DataFrame, SparkSession

from wardlens import cohorts
from wardlens.operators.sampling import sample_exactly
from wardlens.reports import by_diagnosis, cohort
from wardlens.sources.hospital import Hospital

SEARCHES = (
    cohorts.Search(
        "diabetes", "diagnosis", "description", "diabetes|diabetic", "regex"
    ),
    cohorts.Search("mechanical", "procedure", "label", "%mech%vent%", "wildcard"),
    cohorts.Search("ventilation", "procedure", "label", "VENTILAT_ON%", "wildcard"),
)


def demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of sepsis admissions and mean age at death by ethnicity and gender."""
    tables = Hospital(spark, folder)
    return cohort.demographics(tables.patients, tables.admissions)


def insurance_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count sepsis admissions per insurer."""
    return cohort.insurance_mix(Hospital(spark, folder).admissions)


def comorbid_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Count sepsis patients with at least one of four chronic conditions."""
    tables = Hospital(spark, folder)
    return cohort.comorbid_patients(
        tables.patients, tables.admissions, tables.diagnoses_icd
    )


def top_medications(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most prescribed generic drugs in sepsis admissions."""
    tables = Hospital(spark, folder)
    return cohort.top_medications(tables.prescriptions, tables.admissions)


def stay_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the range, mean and quartile bucket means of ICU length of stay for sepsis admissions."""
    tables = Hospital(spark, folder)
    return cohort.stay_distribution(tables.icustays, tables.admissions)


def readmission_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of sepsis patients admitted for sepsis more than once."""
    tables = Hospital(spark, folder)
    return cohort.readmission_rate(tables.patients, tables.admissions)


def top_lab_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent lab tests in sepsis admissions."""
    tables = Hospital(spark, folder)
    return cohort.top_lab_tests(tables.labevents, tables.d_codes, tables.admissions)


def procedure_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ventilation rate across the procedure records of sepsis admissions."""
    tables = Hospital(spark, folder)
    return cohort.procedure_rate(
        tables.admissions, tables.procedures_icd, tables.d_codes
    )


def top_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequently coded procedures in sepsis admissions."""
    tables = Hospital(spark, folder)
    return cohort.top_procedures(
        tables.procedures_icd, tables.d_codes, tables.admissions
    )


def stay_medication_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sepsis report's correlation between ICU length of stay and medication count."""
    tables = Hospital(spark, folder)
    return cohort.stay_medication_correlation(
        tables.icustays, tables.admissions, tables.prescriptions
    )


def stay_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact quartiles of ICU length of stay per admitting diagnosis."""
    tables = Hospital(spark, folder)
    return by_diagnosis.compute_stay_quartiles(tables.icustays, tables.admissions)


def stay_medication_pearson(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Pearson correlation of ICU length of stay and medication count per admitting diagnosis."""
    tables = Hospital(spark, folder)
    return by_diagnosis.compute_stay_medication_correlation(
        tables.icustays, tables.admissions, tables.prescriptions
    )


def top_medications_by_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most prescribed generic drugs per admitting diagnosis."""
    tables = Hospital(spark, folder)
    return by_diagnosis.get_top_medications(tables.prescriptions, tables.admissions)


def diagnosis_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute readmission, comorbidity and ventilation metrics per admitting diagnosis."""
    tables = Hospital(spark, folder)
    return by_diagnosis.build_scorecard(
        tables.patients,
        tables.admissions,
        tables.diagnoses_icd,
        tables.procedures_icd,
        tables.d_codes,
    )


def approx_patients_per_code(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate distinct patient count per diagnosis code."""
    return by_diagnosis.approx_patients_per_code(Hospital(spark, folder).diagnoses_icd)


def code_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Return the patient ID of each subarachnoid haemorrhage record, without deduplicating."""
    diagnoses_df = Hospital(spark, folder).diagnoses_icd
    return cohorts.filter_by_codes(diagnoses_df, [cohorts.HAEMORRHAGE_CODE]).select(
        "subject_id"
    )


def condition_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Return diagnosis records whose description mentions diabetes, joined to patient details."""
    tables = Hospital(spark, folder)
    return cohorts.build_condition_cohort(
        tables.diagnoses_icd, tables.d_codes, tables.patients
    )


def cohort_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample five rows from the diabetes cohort for manual review."""
    return sample_exactly(condition_cohort(spark, folder), "row_id", 5)


def cohort_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find diabetes and ventilation records by pattern matching on their code titles."""
    tables = Hospital(spark, folder)
    return cohorts.search_records(
        tables.diagnoses_icd, tables.procedures_icd, tables.d_codes, SEARCHES
    )
