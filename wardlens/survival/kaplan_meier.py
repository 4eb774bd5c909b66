"""The product-limit estimator (Kaplan and Meier, 1958), with confidence band and median survival time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.ordering import running_product, running_sum, sorted_blocks

# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.959964


def kaplan_meier(
    subjects: DataFrame,
    duration_col: str,
    event_col: str,
    group_cols: Sequence[str] = (),
    z_critical: float = Z_95,
) -> DataFrame:
    """Estimate a survival curve per group, with one row per distinct duration, always including 0.

    Returns ``group_cols``, the duration, ``at_risk``, ``events``, ``censored``, ``survival`` and the
    exponential Greenwood confidence bounds ``lower`` and ``upper``. A subject censored at a time is
    still at risk at that time. Subjects with a missing duration or event flag are dropped.
    """
    observed = F.col(event_col).cast("boolean")
    subject_row = F.struct(duration_col, observed.alias("observed"))
    origin_row = F.struct(F.lit(0).alias(duration_col), F.lit(None).alias("observed"))
    event_table = (
        subjects.dropna(subset=[duration_col, event_col])
        .select(*group_cols, F.inline(F.array(subject_row, origin_row)))
        .groupBy(*group_cols, duration_col)
        .agg(
            F.count_if("observed").alias("events"),
            F.count_if(~F.col("observed")).alias("censored"),
        )
    )

    events = F.col("events")
    at_risk = F.col("at_risk")
    survival = F.col("survival")
    survivors = (at_risk - events).cast("double")
    estimates = {
        "survival": running_product(
            F.when(events > 0, survivors / at_risk).otherwise(1.0)
        ),
        "greenwood": running_sum(F.try_divide(events, at_risk * survivors)),
    }
    curve = (
        sorted_blocks(event_table, [duration_col], group_cols)
        .with_running(
            {"at_risk": running_sum(events + F.col("censored"), reverse=True)}
        )
        .with_running(estimates)
        .rows
    )
    half_width = z_critical * F.sqrt("greenwood") / -F.log(survival)
    exponent = F.when((survival > 0) & (survival < 1), F.exp(half_width)).otherwise(1.0)
    return curve.select(
        *group_cols,
        duration_col,
        "at_risk",
        "events",
        "censored",
        "survival",
        F.pow(survival, exponent).alias("lower"),
        F.pow(survival, 1 / exponent).alias("upper"),
    )


def median_survival_time(
    curve: DataFrame, time_col: str, threshold: float = 0.5
) -> DataFrame:
    """Return one row with the subject count and the first time survival is at or below ``threshold``, if any."""
    # Floating-point error can leave a product that should be exactly 0.5 slightly above it.
    reached_threshold = F.round("survival", 12) <= threshold
    return curve.agg(
        F.coalesce(F.max("at_risk"), F.lit(0)).alias("subjects"),
        F.min(F.when(reached_threshold, F.col(time_col))).alias("median_time"),
    )
