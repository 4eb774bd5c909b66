"""Survival analysis queries for time to discharge and time to death."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.cohorts import join_stays_to_admissions, get_stays_with_demographics
from wardlens.operators.summaries import union_all
from wardlens.plans.dates import DEATHS_KNOWN_UNTIL
from wardlens.session import run_concurrently
from wardlens.sources.hospital import Hospital
from wardlens.survival import concordance, cox, curves, discharge
from wardlens.survival.kaplan_meier import median_survival_time
from wardlens.survival.subjects import time_to_death


def _load_stays(spark: SparkSession, folder: str) -> DataFrame:
    hospital = Hospital(spark, folder)
    return join_stays_to_admissions(hospital.icustays, hospital.admissions)


def _load_stays_with_demographics(spark: SparkSession, folder: str) -> DataFrame:
    hospital = Hospital(spark, folder)
    return get_stays_with_demographics(
        hospital.icustays, hospital.admissions, hospital.patients
    )


def kaplan_meier(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Kaplan-Meier curve of days to discharge for ICU patients."""
    curve = curves.compute_discharge_curve(_load_stays(spark, folder))
    return curve.select(*discharge.CURVE_COLUMNS)


def survival_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 95% confidence band for the days-to-discharge curve."""
    curve = curves.compute_discharge_curve(_load_stays(spark, folder))
    return curve.select(*discharge.BAND_COLUMNS)


def survival_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Compute days-to-discharge curves stratified by gender."""
    return discharge.compute_stratified_curves(
        _load_stays_with_demographics(spark, folder), curves.gender_stratum()
    )


def survival_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Compute days-to-discharge curves stratified into three age bands."""
    return discharge.compute_stratified_curves(
        _load_stays_with_demographics(spark, folder), curves.age_stratum()
    )


def logrank_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run log-rank tests for differences in time to discharge by gender and by age band."""
    return discharge.compare_strata(_load_stays_with_demographics(spark, folder))


def survival_after_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the survival curve in years from admission to death, censoring living patients."""
    hospital = Hospital(spark, folder)
    return curves.compute_overall_survival_curve(
        hospital.admissions, hospital.patients, DEATHS_KNOWN_UNTIL
    )


def median_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median time to discharge in days and the median time to death in years."""
    queries = {"discharge": kaplan_meier, "death": survival_after_admission}

    def compute_median(curve_name: str) -> DataFrame:
        curve = queries[curve_name](spark, folder)
        return median_survival_time(curve, "time").select(
            F.lit(curve_name).alias("curve"), "*"
        )

    return union_all(run_concurrently(spark, compute_median, queries))


def cox_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate Cox coefficients for age and gender on time to discharge, with standard errors and tests."""
    return cox.build_coefficient_table(
        spark,
        discharge.fit_discharge_model(_load_stays_with_demographics(spark, folder)),
    )


def cox_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return goodness-of-fit statistics for the Cox model of time to discharge."""
    stays = _load_stays_with_demographics(spark, folder)
    return discharge.summarize_discharge_model(
        discharge.fit_discharge_model(stays), stays
    )


def cox_discharge_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each ICU patient's median days to discharge and probability of remaining in hospital after a week."""
    return discharge.forecast_discharge(_load_stays_with_demographics(spark, folder))


def concordance_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the concordance index for age at admission as a predictor of time to death."""
    hospital = Hospital(spark, folder)
    subjects = time_to_death(hospital.admissions, hospital.patients, DEATHS_KNOWN_UNTIL)
    return concordance.concordance_index(subjects, "days", "event", "age_days")
