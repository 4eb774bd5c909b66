"""The log-rank test for differences between survival curves (Mantel, 1966)."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.bounded import collect_at_most, create_literal_df
from wardlens.operators.ordering import running_sum, sorted_blocks
from wardlens.sources.storage import materialize
from wardlens.survival.cox import chi_squared_tail

MAX_STRATA = 50
MIN_P_VALUE = 1e-300

_SCHEMA = "stratum string, observed bigint, expected double, degrees_of_freedom int, chi_squared double, p double"


def logrank_test(
    subjects: DataFrame, duration_col: str, event_col: str, stratum_col: str
) -> DataFrame:
    """Return each stratum's ``observed`` and ``expected`` event counts with the overall log-rank test result.

    The hypergeometric covariance corrects for ties. ``chi_squared`` and ``p`` are null for a single stratum, or
    if the covariance has insufficient rank. Subjects with a missing value in any input column are dropped.
    """
    projected = subjects.select(
        duration_col,
        F.col(event_col).cast("boolean"),
        F.col(stratum_col).cast("string"),
    )
    counts = materialize(
        projected.toDF("time", "event", "stratum")
        .dropna()
        .groupBy("time", "stratum")
        .agg(F.count("*").alias("leaving"), F.count_if("event").alias("events"))
    )
    observed = dict(
        sorted(
            collect_at_most(
                counts.groupBy("stratum").sum("events"), MAX_STRATA, "strata"
            )
        )
    )
    if not observed:
        return create_literal_df(subjects.sparkSession, [], _SCHEMA)

    expected, covariance = _compute_expected_events(counts, list(observed))
    result = {"degrees_of_freedom": (dof := len(observed) - 1)}
    if dof and np.linalg.matrix_rank(covariance[1:, 1:], rtol=1e-12) == dof:
        residuals = (np.array(list(observed.values())) - expected)[1:]
        statistic = float(residuals @ np.linalg.solve(covariance[1:, 1:], residuals))
        p_value = chi_squared_tail(statistic, dof)
        result |= {
            "chi_squared": statistic,
            "p": p_value if p_value >= MIN_P_VALUE else 0.0,
        }
    rows = [
        {
            "stratum": name,
            "observed": observed_count,
            "expected": expected_count,
            **result,
        }
        for (name, observed_count), expected_count in zip(
            observed.items(), expected.tolist()
        )
    ]
    return create_literal_df(subjects.sparkSession, rows, _SCHEMA)


def _compute_expected_events(
    counts: DataFrame, strata: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute expected events per stratum and their covariance under the null hypothesis of equal survival."""
    stratum_filters = {
        f"leaving_{i}": F.col("stratum") == name for i, name in enumerate(strata)
    }
    event_table = counts.groupBy("time").agg(
        F.sum("events").alias("events"),
        *(
            F.sum(F.when(cond, F.col("leaving")).otherwise(0)).alias(name)
            for name, cond in stratum_filters.items()
        ),
    )
    at_risk_aggs = {
        f"{name}_or_later": running_sum(name, reverse=True) for name in stratum_filters
    }
    risk_table = sorted_blocks(event_table, ["time"]).with_running(at_risk_aggs).rows

    events = F.col("events").cast("double")
    at_risk = sum(map(F.col, at_risk_aggs))
    proportions = [F.col(name) / at_risk for name in at_risk_aggs]
    variance_factor = events * (at_risk - events) / F.greatest(at_risk - 1, F.lit(1))
    cov_terms = (
        variance_factor * p_i * (int(p_i is p_j) - p_j)
        for p_i, p_j in product(proportions, repeat=2)
    )
    expected, covariance = risk_table.agg(
        F.array(*(F.sum(events * proportion) for proportion in proportions)),
        F.array(*map(F.sum, cov_terms)),
    ).first()
    return np.array(expected), np.reshape(covariance, (len(strata), -1))
