"""Prefix sums within groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.session import get_shuffle_partitions
from wardlens.sources.storage import stage

# A range is skewed if its row count exceeds both _SKEW_MIN_ROWS and _SKEW_FACTOR times the mean per shuffle partition.
_SKEW_MIN_ROWS = 10_000
_SKEW_FACTOR = 2


def bucketize_uniform(spark: SparkSession, uniform_value: Column) -> Column:
    """Map uniform random values to one bucket per shuffle partition, preserving their order."""
    return F.floor(uniform_value * get_shuffle_partitions(spark))


def with_prefix_sum(
    df: DataFrame,
    value_col: str,
    level_cols: Sequence[str],
    order: Sequence[str],
    output_col: str,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_col`` within each ``level_cols[0]`` group.

    Each group is sorted by the remaining ``level_cols``, which split it into nested ranges, and then by
    ``order``. The row-level window covers only the innermost range; outer levels sum just the range totals.
    Precomputed totals for the innermost ranges may be passed as ``totals``, with row counts in ``rows``.
    Nulls form their own group or range.

    The order of tied rows is nondeterministic. If ties skew a range, it is split further by
    ``order`` and then by input partition id. This affects performance but not the sums.
    """
    if totals is None:
        totals = stage(_aggregate_totals(df, value_col, level_cols), "range-totals")
    max_rows, total_rows = totals.agg(
        F.zeroifnull(F.max("rows")), F.zeroifnull(F.sum("rows"))
    ).first()
    if max_rows <= max(
        _SKEW_MIN_ROWS,
        _SKEW_FACTOR * total_rows / get_shuffle_partitions(df.sparkSession),
    ):
        return _summed(df, value_col, level_cols, order, output_col, totals)
    # Materialize the partition ids, because a second scan may partition the input differently.
    salted_df = stage(df.withColumn("_origin", F.spark_partition_id()), "tied-rows")
    return _summed(
        salted_df, value_col, [*level_cols, *order, "_origin"], order, output_col
    ).drop("_origin")


def _aggregate_totals(
    df: DataFrame, value_col: str, level_cols: Sequence[str]
) -> DataFrame:
    total = F.sum(value_col).cast(df.schema[value_col].dataType)
    return df.groupBy(*level_cols).agg(
        total.alias(value_col), F.count("*").alias("rows")
    )


def _summed(
    df: DataFrame,
    value_col: str,
    level_cols: Sequence[str],
    order: Sequence[str],
    output_col: str,
    totals: DataFrame | None = None,
) -> DataFrame:
    value_type = df.schema[value_col].dataType
    range_key = F.struct(*level_cols).alias("_range")
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.sum(value_col).over(window).cast(value_type) - F.col(value_col)
    keyed_df = df.select("*", range_key)
    if len(level_cols) > 1:
        if totals is None:
            totals = _aggregate_totals(df, value_col, level_cols)
        range_offsets = _summed(
            totals, value_col, level_cols[:-1], level_cols[-1:], output_col
        )
        keyed_df = keyed_df.join(
            range_offsets.select(range_key, F.col(output_col).alias("_before_range")),
            "_range",
        )
        prefix_sum += F.col("_before_range")
    return keyed_df.select(*df.columns, prefix_sum.cast(value_type).alias(output_col))
