"""Partitioning and join helpers for text processing jobs on clinical notes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.session import (
    estimate_size_bytes,
    get_largest_scan_bytes,
    get_shuffle_partitions,
)

BYTES_PER_PARTITION = 2**23
# Each task sorts the tokens and matches of its notes, which are about 100 times the size of the stored text.
BYTES_PER_SORTED_PARTITION = 2**21
MAX_PARTITIONS = 100_000


def partition_by_note(notes: DataFrame) -> DataFrame:
    """Select ``note_id`` and ``text`` and repartition by ``note_id``.

    Text is smaller than the tokens and matches derived from it. Shuffling it once, up front,
    lets every downstream window, aggregation and join on ``note_id`` avoid a shuffle.
    """
    return repartition_like_notes(notes.select("note_id", "text"), notes)


def repartition_like_notes(rows: DataFrame, notes: DataFrame) -> DataFrame:
    """Repartition rows derived from ``notes`` by ``note_id``, targeting a fixed amount of stored text per task."""
    spark = notes.sparkSession
    # Text costs far more per byte than adaptive query execution assumes, so set the partition count explicitly.
    estimated_bytes = estimate_size_bytes(notes)
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimated_bytes // BYTES_PER_SORTED_PARTITION,
    )
    n_partitions = min(target_partitions, get_shuffle_partitions(spark))
    if estimated_bytes // BYTES_PER_SORTED_PARTITION > n_partitions:
        # A join's size estimate is the product of its inputs, so only exceed the session's count based on file size.
        n_partitions = max(
            n_partitions,
            min(
                target_partitions,
                get_largest_scan_bytes(notes) // BYTES_PER_SORTED_PARTITION,
                MAX_PARTITIONS,
            ),
        )
    return rows.repartition(n_partitions, "note_id")


def ensure_parallelism(notes: DataFrame) -> DataFrame:
    """Select ``note_id`` and ``text`` for jobs with no partitioning requirement, shuffling only a small corpus."""
    n_cores = notes.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(notes) < n_cores * BYTES_PER_PARTITION
    return partition_by_note(notes) if is_small else notes.select("note_id", "text")


def pool_findings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union two DataFrames of findings so that the result is safe to group by ``note_id``.

    Spark 4.1 can plan a union of co-partitioned inputs as still partitioned, and then execute it
    as a plain concatenation that splits a note's rows across two tasks. Recomputing the key hides
    the partitioning from the planner.
    """
    return first.unionByName(second).withColumn(
        "note_id", F.least("note_id", "note_id")
    )


def join_findings(
    notes: DataFrame, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Join findings back to their notes on ``note_id``, reusing the existing partitioning.

    The sort-merge hint stops Spark from broadcasting the findings, whose size it underestimates.
    """
    return notes.join(findings.hint("merge"), "note_id", how)
