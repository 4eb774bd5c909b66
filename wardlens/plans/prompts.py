"""Queries that build diabetes risk prompts."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.cohort import condition_cohort
from wardlens.plans.dates import RECORDS_END_YEAR
from wardlens.prompts import cases, styles
from wardlens.sources.hospital import Hospital


def describe_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Build a one-line summary of each patient in the diabetes cohort."""
    hospital = Hospital(spark, folder)
    cohort = condition_cohort(spark, folder)
    return cases.describe_patients(
        cohort, hospital.chartevents, hospital.d_codes, RECORDS_END_YEAR
    )


def risk_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient's age, latest BMI, latest A1C and family history."""
    hospital = Hospital(spark, folder)
    return cases.build_risk_cases(
        hospital.patients,
        hospital.chartevents,
        hospital.labevents,
        hospital.diagnoses_icd,
        hospital.d_codes,
        RECORDS_END_YEAR,
    )


def shot_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Build zero-shot, one-shot and few-shot prompts for each patient."""
    return styles.build_few_shot_prompts(risk_cases(spark, folder))


def stepwise_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Build a chain-of-thought prompt for each patient."""
    return styles.build_chain_of_thought_prompts(risk_cases(spark, folder))


def tree_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Build a decision-tree prompt for each patient."""
    return styles.build_decision_tree_prompts(risk_cases(spark, folder))


def combined_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Build a combined few-shot, chain-of-thought and decision-tree prompt for each patient."""
    return styles.build_combined_prompts(risk_cases(spark, folder))
