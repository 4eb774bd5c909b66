"""Z-score standardization using the population standard deviation. Constant features scale to 0."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from wardlens.functions.arrays import array_literal
from wardlens.functions.numeric import finite_or_null

# A standard deviation this small relative to the mean is floating-point error on a constant feature.
RELATIVE_TOLERANCE = 1e-14


def columns_of_type(
    df: DataFrame, data_type: type[DataType], exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of columns whose type is an instance of ``data_type``, such as ``NumericType``."""
    fields = (
        field for field in df.schema.fields if isinstance(field.dataType, data_type)
    )
    return [field.name for field in fields if field.name not in exclude]


def _inverse_deviation(mean: float, deviation: float) -> float:
    return 1 / deviation if deviation > RELATIVE_TOLERANCE * abs(mean) else 0.0


def standardize(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Convert numeric columns not in ``exclude`` to z-scores; non-finite values become null."""
    col_exprs = {
        name: finite_or_null(F.col(name).cast("double"))
        for name in columns_of_type(df, NumericType, exclude)
    }
    if not col_exprs:
        return df
    stats = df.agg(
        *(F.array(F.avg(expr), F.stddev_pop(expr)) for expr in col_exprs.values())
    ).first()
    for name, (mean, stddev) in zip(list(col_exprs), stats, strict=True):
        if mean is not None:
            # A constant column can produce -0.0; adding zero normalizes it to 0.0.
            col_exprs[name] = (col_exprs[name] - mean) * _inverse_deviation(
                mean, stddev
            ) + 0.0
    return df.withColumns(col_exprs)


@dataclass(frozen=True)
class ArrayScaler:
    """A standard scaler holding the element-wise means and standard deviations of an array column."""

    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        input_col: str,
        weight_col: str | None = None,
        variance_col: str | None = None,
    ) -> Self:
        """Fit the scaler to the arrays in ``input_col``.

        If each row is the mean of ``weight_col`` observations with population variances in
        ``variance_col``, the fitted statistics are those of all the underlying observations.
        """
        weight = F.col(weight_col).cast("double") if weight_col else F.lit(1.0)
        aggregates = [
            F.sum(weight).alias("total"),
            F.sum(weight * weight).alias("squares"),
            Summarizer.metrics("mean", "variance")
            .summary(array_to_vector(F.col(input_col)), weight)
            .alias("between"),
        ]
        if variance_col:
            within_variance = Summarizer.mean(
                array_to_vector(F.col(variance_col)), weight
            )
            aggregates.append(within_variance.alias("within"))
        # Group by a constant so empty input yields no rows; an ungrouped Summarizer would fail.
        summary = df.groupBy(F.lit(True)).agg(*aggregates).first()
        if summary is None:
            return cls([], [])
        population_correction = 1 - summary.squares / summary.total**2
        variance = summary.between.variance.toArray() * population_correction
        if variance_col:
            variance += summary.within.toArray()
        return cls(summary.between.mean.toArray().tolist(), np.sqrt(variance).tolist())

    def scale(self, input_col: str) -> Column:
        """Return the element-wise z-scores of an array column."""
        means = array_literal(self.means, "double")
        scale_factors = array_literal(
            list(map(_inverse_deviation, self.means, self.deviations)), "double"
        )
        return F.transform(
            input_col,
            lambda value, index: (value - means[index]) * scale_factors[index],
        )

    def scale_matrix(self, rows: np.ndarray) -> np.ndarray:
        """Apply the same scaling as ``scale`` to a NumPy matrix, for use inside a task."""
        return (rows - self.means) * list(
            map(_inverse_deviation, self.means, self.deviations)
        )
