"""Proportional hazards regression (Cox, 1972) with Efron's method for tied times (1977)."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.numeric import finite_or_null
from wardlens.operators.bounded import create_literal_df
from wardlens.session import cached
from wardlens.survival.concordance import concordance_index
from wardlens.survival.kaplan_meier import Z_95
from wardlens.survival.likelihood import PartialLikelihood

logger = logging.getLogger(__name__)

STEP_TOLERANCE = 1e-9
# Per-event eigenvalue, on standardized covariates, below which the information matrix is treated as singular.
MIN_INFORMATION = 1e-10


@dataclass(frozen=True)
class CoxModel:
    """A fitted Cox model. Without a unique finite maximum, ``failure`` gives the reason and estimates are None."""

    covariates: Sequence[str]
    subjects: int
    events: int
    failure: str | None = None
    coefficients: Sequence[float] | None = None
    std_errors: Sequence[float] | None = None
    log_likelihood: float | None = None
    null_log_likelihood: float | None = None
    means: Sequence[float] | None = None

    def relative_hazard(self) -> Column:
        """Return the fitted hazard relative to a subject with mean covariates."""
        return F.exp(self.log_hazard() - float(np.dot(self.coefficients, self.means)))

    def log_hazard(self) -> Column:
        """Return the linear predictor: the log hazard relative to a subject with all covariates at 0."""
        terms = zip(self.covariates, self.coefficients, strict=True)
        return sum(finite_or_null(name) * coefficient for name, coefficient in terms)


def fit_cox(
    subjects: DataFrame,
    duration_col: str,
    event_col: str,
    covariates: Sequence[str],
    max_iterations: int = 50,
) -> CoxModel:
    """Maximize the unpenalized partial likelihood by Newton's method with step halving.

    Subjects with a missing value in any input column are dropped. A failed fit is logged and returned.
    """
    likelihood = PartialLikelihood(subjects, duration_col, event_col, covariates)
    with cached(likelihood.blocks):
        return _maximize_likelihood(likelihood, covariates, max_iterations)


def _maximize_likelihood(
    likelihood: PartialLikelihood, covariates: Sequence[str], max_iterations: int
) -> CoxModel:
    model = CoxModel(list(covariates), likelihood.subjects, likelihood.events)

    def report_failure(reason: str) -> CoxModel:
        logger.warning(
            "The Cox model on %s has no fit: %s.", ", ".join(covariates), reason
        )
        return replace(model, failure=reason)

    if not likelihood.events:
        return report_failure("there are no events")
    beta = np.zeros(len(covariates))
    null_fit = current = likelihood.at(beta)
    damping = 1.0
    for _ in range(max_iterations):
        if np.linalg.eigvalsh(current.information)[0] < MIN_INFORMATION * model.events:
            singular_reason = "the covariates are constant or collinear"
            return report_failure(
                singular_reason
                if current is null_fit
                else "a coefficient grows without bound"
            )
        covariance = np.linalg.inv(current.information)
        step = covariance @ current.score
        if np.abs(step).max() < STEP_TOLERANCE:
            return replace(
                model,
                coefficients=((beta + step) / likelihood.scales).tolist(),
                std_errors=(np.sqrt(np.diag(covariance)) / likelihood.scales).tolist(),
                log_likelihood=current.value,
                null_log_likelihood=null_fit.value,
                means=likelihood.centres,
            )
        trial = likelihood.at(beta + damping * step)
        if trial.is_finite and trial.value >= current.value - 1e-12 * abs(
            current.value
        ):
            beta = beta + damping * step
            current = trial
            damping = 1.0
        else:
            damping /= 2
    return report_failure(f"no convergence in {max_iterations} iterations")


def build_coefficient_table(
    spark: SparkSession, model: CoxModel, z_critical: float = Z_95
) -> DataFrame:
    """Return each covariate's coefficient, hazard ratio, standard error, confidence interval and Wald test."""
    rows = [{"covariate": name} for name in model.covariates]
    if not model.failure:
        for row, estimate, se in zip(
            rows, model.coefficients, model.std_errors, strict=True
        ):
            row.update(
                coef=estimate, std_error=se, p=chi_squared_tail((estimate / se) ** 2, 1)
            )
    estimates = create_literal_df(
        spark, rows, "covariate string, coef double, std_error double, p double"
    )
    coef = F.col("coef")
    std_error = F.col("std_error")
    return estimates.select(
        "covariate",
        "coef",
        F.exp(coef).alias("hazard_ratio"),
        "std_error",
        (coef - z_critical * std_error).alias("coef_lower"),
        (coef + z_critical * std_error).alias("coef_upper"),
        (coef / std_error).alias("z"),
        "p",
    )


def summarize_fit(
    model: CoxModel, subjects: DataFrame, duration_col: str, event_col: str
) -> DataFrame:
    """Return one row with counts, log likelihoods, partial AIC, likelihood-ratio test and exact concordance."""
    metrics = dict.fromkeys(["partial_aic", "lr_statistic", "lr_p"])
    if model.failure:
        concordance = subjects.sparkSession.range(1).withColumn(
            "concordance", F.lit(None)
        )
    else:
        concordance = concordance_index(
            subjects.withColumn("log_hazard", model.log_hazard()),
            duration_col,
            event_col,
            "log_hazard",
        )
        lr_statistic = max(2 * (model.log_likelihood - model.null_log_likelihood), 0.0)
        metrics = {
            "partial_aic": 2 * len(model.covariates) - 2 * model.log_likelihood,
            "lr_statistic": lr_statistic,
            "lr_p": chi_squared_tail(lr_statistic, len(model.covariates)),
        }
    return concordance.select(
        F.lit(model.subjects).cast("bigint").alias("subjects"),
        F.lit(model.events).cast("bigint").alias("events"),
        F.lit(model.log_likelihood).cast("double").alias("log_likelihood"),
        F.lit(model.null_log_likelihood).cast("double").alias("null_log_likelihood"),
        *(F.lit(value).cast("double").alias(name) for name, value in metrics.items()),
        F.col("concordance").cast("double"),
    )


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared upper-tail probability, in closed form for integer degrees of freedom."""
    half_stat = statistic / 2
    if half_stat <= 0:
        return 1.0
    shapes = (k / 2 for k in range(dof % 2, dof - 1, 2))
    terms = (
        math.exp(shape * math.log(half_stat) - half_stat - math.lgamma(shape + 1))
        for shape in shapes
    )
    return (dof % 2) * math.erfc(math.sqrt(half_stat)) + sum(terms)
