"""Run expensive row-wise transformations, committing in parts so an interrupted run can resume."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.sources.storage import SUCCESS_MARKER, glob_paths, stage, write_table


def read_completed_parts(spark: SparkSession, table_path: str) -> DataFrame:
    """Read all completed parts of a table, skipping any that were only partially written."""
    return spark.read.parquet(*_list_completed_parts(spark, table_path))


def _list_completed_parts(spark: SparkSession, table_path: str) -> list[str]:
    markers = glob_paths(spark, f"{table_path}/part=*/{SUCCESS_MARKER}")
    return [marker.removesuffix(f"/{SUCCESS_MARKER}") for marker in markers]


def process_incrementally(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    table_path: str,
    rows_per_part: int,
) -> DataFrame:
    """Transform and append the rows whose ``keys`` are not yet in ``table_path``, and return the full table.

    ``transform`` must preserve the key columns. An interruption loses at most one part's work.
    """
    spark = rows.sparkSession
    completed_parts = _list_completed_parts(spark, table_path)
    pending = (
        rows.join(read_completed_parts(spark, table_path), list(keys), "anti")
        if completed_parts
        else rows
    )
    parts = _split_into_parts(pending, keys, rows_per_part)
    if not parts and not completed_parts:
        parts = [pending]
    for part_id, part in enumerate(parts, start=len(completed_parts)):
        write_table(transform(part), table_path, f"part={part_id}")
    return read_completed_parts(spark, table_path)


def _split_into_parts(
    rows: DataFrame, keys: Sequence[str], rows_per_part: int
) -> list[DataFrame]:
    """Hash-partition rows into roughly equal parts. Multiple parts are staged so each scans only its own rows."""
    num_parts = math.ceil(rows.count() / rows_per_part)
    if num_parts <= 1:
        return [rows] * num_parts
    with_part_id = rows.withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(num_parts)))
    staged = stage(
        with_part_id.hint("rebalance", "part"), "pending", partition_by=["part"]
    )
    return [
        staged.filter(F.col("part") == part_id).drop("part")
        for part_id in range(num_parts)
    ]
