"""Counts, totals, top-k queries and table profiling."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.arrays import array_literal


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def grand_total(df: DataFrame, column: str) -> Column:
    """Return the sum of a column over the whole DataFrame as a scalar subquery."""
    return df.agg(F.sum(column)).scalar()


def top_k(df: DataFrame, metric_col: str, key_col: str, k: int) -> DataFrame:
    """Return the ``k`` rows with the largest ``metric_col``, breaking ties by ``key_col``, nulls first."""
    return df.orderBy(F.desc(metric_col), F.asc_nulls_first(key_col)).limit(k)


def top_counts(
    df: DataFrame, key_col: str, k: int, count_col: str = "count"
) -> DataFrame:
    """Return the ``k`` most frequent values of ``key_col`` with their counts."""
    return top_k(
        df.groupBy(key_col).agg(F.count("*").alias(count_col)), count_col, key_col, k
    )


def top_counts_per_group(
    df: DataFrame, group_col: str, key_col: str, k: int, count_col: str = "count"
) -> DataFrame:
    """Return the ``k`` most frequent values per group with their counts and a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so each task sends at most ``k`` rows per group.
    """
    window = Window.partitionBy(group_col).orderBy(
        F.desc(count_col), F.asc_nulls_first(key_col)
    )
    counts_df = df.groupBy(group_col, key_col).agg(F.count("*").alias(count_col))
    ranked_df = counts_df.select(
        group_col, F.row_number().over(window).alias("rank"), key_col, count_col
    )
    return ranked_df.filter(F.col("rank") <= k)


def first_rows(
    df: DataFrame, order: Sequence[Column | str], n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows in ascending ``order``, with a 1-based row number in ``output_col``."""
    keyed_row = F.struct(
        F.struct(*order).alias("key"), F.struct(*df.columns).alias("row")
    )
    head_df = (
        df.orderBy(*order)
        .limit(n)
        .agg(F.sort_array(F.collect_list(keyed_row)).alias("head"))
    )
    numbered_df = head_df.select(F.posexplode("head.row").alias("index", "row"))
    return numbered_df.select((F.col("index") + 1).alias(output_col), "row.*")


def profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column with its data type, table dimensions and count of non-null, non-NaN values."""
    return union_all(
        _profile_table(table_name, df) for table_name, df in tables.items()
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    non_null_counts = (
        F.count(
            F.nanvl(df[column], F.lit(None))
            if dtype in ("float", "double")
            else df[column]
        )
        for column, dtype in df.dtypes
    )
    column_names, data_types = (
        array_literal(values, "string") for values in zip(*df.dtypes, strict=True)
    )
    return (
        df.agg(
            F.count("*").alias("row_count"), F.array(*non_null_counts).alias("present")
        )
        .select("row_count", F.posexplode("present").alias("index", "non_null_count"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.get(column_names, "index").alias("column_name"),
            F.get(data_types, "index").alias("data_type"),
            "row_count",
            F.lit(len(df.columns)).alias("column_count"),
            "non_null_count",
        )
    )
