"""Encoding of numeric and categorical columns as feature arrays."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count as counting
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.arrays import (
    array_literal,
    one_hot_encode,
    alias_with_element_names,
)
from wardlens.functions.numeric import finite_or_null
from wardlens.operators.bounded import collect_at_most
from wardlens.operators.imputation import level_counts, median
from wardlens.session import run_concurrently

MAX_LEVELS = 100_000


def count_levels(frame: DataFrame, columns: Sequence[str]) -> dict[str, dict[str, int]]:
    """Return each column's level counts in code point order, omitting all-null columns."""
    rows = collect_at_most(
        level_counts(frame, columns), MAX_LEVELS, "levels to encode as features"
    )
    counts = {column: {} for column in columns}
    for column, level, count in sorted(rows):
        counts[column][level] = count
    return {column: levels for column, levels in counts.items() if levels}


def one_hot(
    frame: DataFrame, columns: Sequence[str], drop_first: bool = False
) -> DataFrame:
    """Replace string columns with a 0/1 ``<column>_<level>`` indicator per level; nulls are all zeros.

    Column names are case-insensitive, so collisions get the first available suffix: ``_2``, ``_3``, ...
    """
    indicators = {}
    used_names = {name.casefold() for name in frame.columns}
    for column, levels in count_levels(frame, columns).items():
        for level in list(levels)[int(drop_first) :]:
            candidate_names = (
                f"{column}_{level}" + (f"_{suffix}" if suffix > 1 else "")
                for suffix in counting(1)
            )
            name = next(
                name for name in candidate_names if name.casefold() not in used_names
            )
            used_names.add(name.casefold())
            indicators[name] = F.col(column).eqNullSafe(level).cast("int")
    return frame.withColumns(indicators).drop(*columns)


@dataclass(frozen=True)
class TableEncoder:
    """Imputation values and category levels fitted on one table and reusable on others."""

    medians: dict[str, float]
    modes: dict[str, str]
    levels: dict[str, list[str]]

    @classmethod
    def fit(
        cls,
        frame: DataFrame,
        numeric_columns: Sequence[str],
        categorical_columns: Sequence[str],
    ) -> Self:
        """Compute exact medians (0 if there are no values), modes (smallest on ties) and sorted levels."""
        jobs = [
            partial(count_levels, frame, categorical_columns),
            *(partial(median, frame, column) for column in numeric_columns),
        ]
        counts, *medians = run_concurrently(frame.sparkSession, operator.call, jobs)
        return cls(
            medians={
                column: value or 0.0 for column, value in zip(numeric_columns, medians)
            },
            modes={
                column: max(levels, key=levels.get) for column, levels in counts.items()
            },
            levels={column: list(levels) for column, levels in counts.items()},
        )

    @property
    def feature_names(self) -> list[str]:
        """The name of each element in the ``features`` array."""
        indicator_names = [
            f"{column}_{level}"
            for column, levels in self.levels.items()
            for level in levels
        ]
        return [*self.medians, *indicator_names]

    def transform(self, frame: DataFrame) -> DataFrame:
        """Impute missing values and add each row's ``levels`` and ``features`` arrays."""
        imputed = frame.withColumns(self._filled())
        row_levels = F.array(
            *(F.concat(F.lit(f"{name}_"), name) for name in self.levels)
        )
        features = F.concat(
            F.array(*self.medians).cast("array<double>"),
            *(one_hot_encode(name, levels) for name, levels in self.levels.items()),
        )
        return imputed.select(
            "*",
            row_levels.cast("array<string>").alias("levels"),
            alias_with_element_names(features, "features", self.feature_names),
        )

    def cells(self) -> Column:
        """Return compact features: imputed numeric values followed by level indices (-1 for unseen levels)."""
        imputed = self._filled()
        level_indices = (
            F.array_position(array_literal(levels, "string"), imputed[name]) - 1
            for name, levels in self.levels.items()
        )
        return F.array(*(imputed[name] for name in self.medians), *level_indices).cast(
            "array<double>"
        )

    def _filled(self) -> dict[str, Column]:
        numeric_exprs = {
            name: F.coalesce(finite_or_null(name), F.lit(fill_value))
            for name, fill_value in self.medians.items()
        }
        return numeric_exprs | {
            name: F.coalesce(name, F.lit(fill_value))
            for name, fill_value in self.modes.items()
        }
