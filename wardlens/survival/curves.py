"""Kaplan-Meier curves for time to discharge (days) and overall survival (years)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.numeric import bin_values, recode
from wardlens.functions.temporal import DAYS_PER_YEAR, MICROS_PER_DAY
from wardlens.survival.kaplan_meier import kaplan_meier
from wardlens.survival.subjects import time_to_death, time_to_discharge

GENDER_STRATA = {"M": "Male", "F": "Female"}
AGE_BAND_EDGES = (18, 40, 60, 80)


def gender_stratum() -> Column:
    """Map ``gender`` to ``Male`` or ``Female``, or null for any other value."""
    return recode("gender", GENDER_STRATA)


def age_stratum(edges: Sequence[int] = AGE_BAND_EDGES) -> Column:
    """Bin ``age`` into bands such as ``40-60`` (40 inclusive, 60 exclusive), or null if out of range."""
    return bin_values("age", edges)


def compute_discharge_curve(
    stays: DataFrame, stratum: Column | None = None
) -> DataFrame:
    """Compute the days-to-discharge curve with its 95% confidence band, optionally per non-null ``stratum``."""
    group_cols = []
    if stratum is not None:
        stays = stays.withColumn("stratum", stratum).dropna(subset="stratum")
        group_cols = ["stratum"]
    curve = kaplan_meier(
        time_to_discharge(stays), "duration_micros", "event", group_cols
    )
    return curve.withColumn(
        "time", F.col("duration_micros") / MICROS_PER_DAY
    ).withColumnsRenamed({"lower": "lower_95", "upper": "upper_95"})


def compute_overall_survival_curve(
    admissions: DataFrame, patients: DataFrame, censor_at: str
) -> DataFrame:
    """Compute the survival curve in years since admission, censoring living patients at ``censor_at``."""
    curve = kaplan_meier(
        time_to_death(admissions, patients, censor_at), "days", "event"
    )
    years = (F.col("days") / DAYS_PER_YEAR).alias("time")
    return curve.select("days", years, "at_risk", "events", "censored", "survival")
