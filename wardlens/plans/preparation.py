"""Queries that profile, clean, scale and split tables before modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from wardlens.cohorts import filter_by_admitting_diagnosis, get_stays_with_demographics
from wardlens.functions.temporal import is_malformed, parse_timestamp
from wardlens.models.mortality import CATEGORICAL_COLUMNS
from wardlens.operators import encoding, imputation, scaling
from wardlens.operators.named_sql import run_sql
from wardlens.operators.sampling import TEST_AND_VALIDATION, split_exactly
from wardlens.operators.summaries import profile
from wardlens.reports.cohort import assign_stay_quartiles
from wardlens.sources.hospital import Hospital

MODEL_INPUTS = ("admissions", "icustays", "chartevents", "labevents", "noteevents")
NON_FEATURE_COLUMNS = ("icustay_id", "subject_id", "hadm_id", "hospital_expire_flag")

STAYS_PER_UNIT = """
    SELECT admission_type, first_careunit,
           count(*) AS stay_count, count(DISTINCT cohort.subject_id) AS patient_count
    FROM stays JOIN cohort USING (hadm_id)
    GROUP BY admission_type, first_careunit
"""


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the size, column types and completeness of the model input tables."""
    hospital = Hospital(spark, folder)
    return profile({name: hospital.as_stored(name) for name in MODEL_INPUTS})


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Parse drug order dates as timestamps and flag orders with malformed dates."""
    timestamp_columns = {
        "start_time": parse_timestamp("startdate"),
        "end_time": parse_timestamp("enddate"),
    }
    malformed = is_malformed("startdate", "start_time") | is_malformed(
        "enddate", "end_time"
    )
    parsed = Hospital(spark, folder).prescriptions.withColumns(timestamp_columns)
    return parsed.select("row_id", *timestamp_columns, malformed.alias("malformed"))


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing values in each categorical admission column with its mode."""
    admissions = Hospital(spark, folder).admissions.select(
        "hadm_id", *CATEGORICAL_COLUMNS
    )
    return imputation.impute_mode(admissions, CATEGORICAL_COLUMNS)


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode admission type and insurance, dropping the first level as the regression baseline."""
    categorical_columns = ["admission_type", "insurance"]
    admissions = Hospital(spark, folder).admissions.select(
        "hadm_id", *categorical_columns
    )
    return encoding.one_hot(admissions, categorical_columns, drop_first=True)


def global_ntile(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each ICU stay to one of four equal-sized buckets by length of stay."""
    return assign_stay_quartiles(Hospital(spark, folder).icustays)


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize every numeric ICU stay feature to z-scores."""
    hospital = Hospital(spark, folder)
    stays = get_stays_with_demographics(
        hospital.icustays, hospital.admissions, hospital.patients
    )
    feature_columns = scaling.columns_of_type(stays, NumericType, NON_FEATURE_COLUMNS)
    return scaling.standardize(stays, NON_FEATURE_COLUMNS).select(
        "icustay_id", *feature_columns
    )


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly split admissions into training, validation and test sets of exact sizes."""
    admissions = Hospital(spark, folder).admissions.select("hadm_id")
    return split_exactly(admissions, "hadm_id", TEST_AND_VALIDATION)


def sql_over_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Count sepsis stays per admission type and care unit by running SQL over named DataFrames."""
    hospital = Hospital(spark, folder)
    tables = [
        ("STAYS", hospital.icustays),
        ("COHORT", hospital.admissions),
        ("COHORT", filter_by_admitting_diagnosis(hospital.admissions)),
    ]
    return run_sql(spark, STAYS_PER_UNIT, tables)
