"""Distributed exact quantiles that avoid collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.numeric import is_finite
from wardlens.operators.ordering import running_sum, sorted_blocks


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the count, mean and exact quantiles of each group's finite values.

    Returns ``group_cols``, ``count``, ``mean`` and one column per named probability. For n sorted
    values, quantile p is linearly interpolated at the 0-based index p * (n - 1).
    Without ``group_cols``, the result always has one row.
    """
    counts_df = (
        df.filter(is_finite(value_col))
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    running_counts = {
        "_up_to": running_sum("_copies"),
        "_from": running_sum("_copies", reverse=True),
    }
    ranked_df = (
        sorted_blocks(counts_df, [value_col], group_cols)
        .with_running(running_counts)
        .rows
    )
    count_below = F.col("_up_to") - F.col("_copies")
    last_index = count_below + F.col("_from") - 1

    def get_value_at(index: Column) -> Column:
        return F.max(
            F.when((count_below <= index) & (index < F.col("_up_to")), F.col(value_col))
        )

    def interpolate_quantile(probability: float) -> Column:
        index = last_index * probability
        lower = get_value_at(F.floor(index))
        upper = get_value_at(F.ceil(index))
        return lower + (upper - lower) * F.max(index % 1)

    return ranked_df.groupBy(*group_cols).agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("count"),
        (F.sum(F.col(value_col) * F.col("_copies")) / F.sum("_copies")).alias("mean"),
        *(
            interpolate_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ),
    )
