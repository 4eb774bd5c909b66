"""Time-to-discharge analysis of stays enriched with admission and discharge times, gender and age."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.numeric import recode
from wardlens.functions.temporal import MICROS_PER_DAY
from wardlens.operators.summaries import union_all
from wardlens.session import run_concurrently
from wardlens.survival import cox, curves
from wardlens.survival.forecast import compute_baseline_hazard, predict_survival
from wardlens.survival.logrank import logrank_test
from wardlens.survival.subjects import time_to_discharge

COX_COVARIATES = ("age", "male")
CURVE_COLUMNS = ("duration_micros", "time", "at_risk", "events", "censored", "survival")
BAND_COLUMNS = ("duration_micros", "time", "survival", "lower_95", "upper_95")


def compute_stratified_curves(stays: DataFrame, stratum: Column) -> DataFrame:
    """Compute a discharge curve and its confidence band for each non-null ``stratum``."""
    columns = (
        "stratum",
        "duration_micros",
        "time",
        "at_risk",
        "events",
        "survival",
        "lower_95",
        "upper_95",
    )
    return curves.compute_discharge_curve(stays, stratum).select(*columns)


def _with_covariates(stays: DataFrame) -> DataFrame:
    return stays.withColumn("male", recode("gender", {"M": 1, "F": 0}))


def _prepare_cox_subjects(stays: DataFrame) -> DataFrame:
    return time_to_discharge(_with_covariates(stays))


def fit_discharge_model(stays: DataFrame) -> cox.CoxModel:
    """Fit a Cox model of time to discharge on age and a male indicator."""
    return cox.fit_cox(
        _prepare_cox_subjects(stays), "duration_micros", "event", COX_COVARIATES
    )


def summarize_discharge_model(model: cox.CoxModel, stays: DataFrame) -> DataFrame:
    """Return goodness-of-fit statistics for the model on its training stays."""
    return cox.summarize_fit(
        model, _prepare_cox_subjects(stays), "duration_micros", "event"
    )


def forecast_discharge(stays: DataFrame, horizon_days: float = 7) -> DataFrame:
    """Fit a Cox model on completed stays and score every stay with an age and a gender, including open ones.

    Returns ``relative_hazard``, the ``still_in_hospital`` probability at ``horizon_days`` after admission, and
    ``median_days`` to discharge. If the model has no unique finite fit, the failure is logged and all three are null.
    """
    model = fit_discharge_model(stays)
    features = _with_covariates(stays).dropna(subset=COX_COVARIATES)
    if model.failure:
        predictions = features.select("icustay_id", *[F.lit(None).cast("double")] * 3)
    else:
        baseline = compute_baseline_hazard(
            model, _prepare_cox_subjects(stays), "duration_micros", "event"
        )
        predictions = predict_survival(
            model, baseline, features, "icustay_id", horizon_days * MICROS_PER_DAY
        )
        predictions = predictions.withColumn("median", F.col("median") / MICROS_PER_DAY)
    return predictions.toDF(
        "icustay_id", "relative_hazard", "still_in_hospital", "median_days"
    )


def compare_strata(stays: DataFrame) -> DataFrame:
    """Run log-rank tests by ``gender`` and by ``age_band``, labeled in the ``comparison`` column."""
    strata = {"gender": curves.gender_stratum(), "age_band": curves.age_stratum()}

    def run_comparison(name: str) -> DataFrame:
        subjects = time_to_discharge(stays).withColumn("stratum", strata[name])
        result = logrank_test(subjects, "duration_micros", "event", "stratum")
        return result.select(F.lit(name).alias("comparison"), "*")

    return union_all(run_concurrently(stays.sparkSession, run_comparison, strata))
