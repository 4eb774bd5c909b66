"""Per-subject predictions from a Cox model, using Breslow's (1972) baseline hazard estimator."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.ordering import RunningAggregate, running_sum, sorted_blocks
from wardlens.sources.storage import materialize
from wardlens.survival.cox import CoxModel


def compute_baseline_hazard(
    model: CoxModel, subjects: DataFrame, duration_col: str, event_col: str
) -> DataFrame:
    """Compute the ``cumulative_hazard`` at each distinct ``time`` for a subject with mean covariates."""
    scored = subjects.select(
        duration_col, F.col(event_col).cast("boolean"), model.relative_hazard()
    )
    by_time = scored.toDF("time", "event", "hazard").dropna().groupBy("time")
    blocks = (
        sorted_blocks(
            by_time.agg(
                F.count_if("event").alias("events"), F.sum("hazard").alias("leaving")
            ),
            ["time"],
        )
        .with_running({"at_risk": running_sum("leaving", reverse=True)})
        .with_running(
            {"cumulative_hazard": running_sum(F.try_divide("events", "at_risk"))}
        )
    )
    return materialize(blocks.rows.select("time", "cumulative_hazard"))


def predict_survival(
    model: CoxModel, baseline: DataFrame, rows: DataFrame, key_col: str, horizon: float
) -> DataFrame:
    """Predict ``relative_hazard``, ``survival`` at the horizon and ``median`` for each row with all covariates.

    The median is the earliest baseline time with survival at or below 0.5, or null if there is none. It is found
    by a forward as-of join (union and sort) to the baseline, on the cumulative hazard at which survival reaches 0.5.
    """
    horizon_hazard = (
        baseline.filter(F.col("time") <= horizon)
        .agg(F.zeroifnull(F.max("cumulative_hazard")))
        .first()[0]
    )
    hazard = F.col("relative_hazard")
    scored = rows.select(
        key_col, model.relative_hazard().alias("relative_hazard")
    ).filter(hazard.isNotNull())
    median_thresholds = scored.withColumn(
        "cumulative_hazard", F.try_divide(F.lit(math.log(2)), hazard)
    )
    order = [F.asc_nulls_last("cumulative_hazard"), F.asc_nulls_first("time"), key_col]
    blocks = sorted_blocks(
        median_thresholds.unionByName(baseline, allowMissingColumns=True), order
    )
    with_median = blocks.with_running(
        {"median": RunningAggregate(F.col("time"), F.min, F.least, reverse=True)}
    ).rows
    survival = F.exp(-horizon_hazard * hazard).alias("survival")
    return with_median.filter(hazard.isNotNull()).select(
        key_col, hazard, survival, "median"
    )
