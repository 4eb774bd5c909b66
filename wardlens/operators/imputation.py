"""Median and mode imputation of missing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.numeric import finite_or_null
from wardlens.operators.joins import lookup_join, with_accurate_size_stats
from wardlens.operators.quantiles import exact_quantiles


def median(frame: DataFrame, value: str) -> float | None:
    """Return the exact median of a column's finite values, or None if it has none."""
    return exact_quantiles(frame, value, {"median": 0.5}).first()["median"]


def impute_median(
    frame: DataFrame, value: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Fill null and non-finite values with their group's exact median and add ``was_missing``.

    Null keys form their own group. A group without finite values stays null.
    """
    if group_cols:
        group_key = F.struct(*group_cols).alias("_key")
        medians_df = exact_quantiles(frame, value, {"_median": 0.5}, group_cols).select(
            group_key, "_median"
        )
        joined_df = lookup_join(
            frame.select("*", group_key),
            with_accurate_size_stats(medians_df),
            ["_key"],
            "left",
        )
    else:
        joined_df = frame.withColumn("_median", F.lit(median(frame, value)))
    imputed_cols = {
        "was_missing": F.isnull(finite_or_null(value)),
        value: F.coalesce(finite_or_null(value), "_median"),
    }
    return joined_df.withColumns(imputed_cols).select(*frame.columns, "was_missing")


def level_counts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each non-null value of string columns in one pass, returning ``column``, ``level`` and ``count``."""
    unpivoted_df = frame.unpivot([], list(columns), "column", "level").dropna()
    return unpivoted_df.groupBy("column", "level").count()


def impute_mode(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in string columns with each column's mode, using the smallest value on ties."""
    mode_expr = F.min_by("level", F.struct(-F.col("count"), "level"))
    modes = dict(
        level_counts(frame, columns).groupBy("column").agg(mode_expr).collect()
    )
    return frame.fillna(modes) if modes else frame
