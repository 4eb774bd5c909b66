"""Streaming counts and frequency ranking of a cohort's lab tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlens.cohorts import SEPSIS, filter_by_admitting_diagnosis
from wardlens.operators.joins import lookup_join
from wardlens.operators.ordering import number_rows
from wardlens.reports.cohort import count_by_label
from wardlens.sources.hospital import filter_by_kind
from wardlens.streaming.runner import Destination
from wardlens.streaming.segments import SegmentLog

COUNT_COLUMN = "lab_test_count"


def get_lab_counts_log(spark: SparkSession, destination: Destination) -> SegmentLog:
    """Return the segment log written by ``start_lab_counts_stream``."""

    def merge_counts(partial_counts: DataFrame) -> DataFrame:
        return partial_counts.groupBy("label").agg(
            F.sum(COUNT_COLUMN).alias(COUNT_COLUMN)
        )

    return SegmentLog(
        spark, destination.table, f"label string, {COUNT_COLUMN} bigint", merge_counts
    )


def start_lab_counts_stream(
    labevents: DataFrame,
    d_codes: DataFrame,
    admissions: DataFrame,
    destination: Destination,
    diagnosis: str = SEPSIS,
) -> StreamingQuery:
    """Start a stream that counts the cohort's lab results per label, including duplicate rows."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Use an inner join so that Spark can also broadcast the batch when the cohort is the larger side.
        cohort_labevents = lookup_join(
            batch_df,
            filter_by_admitting_diagnosis(admissions, diagnosis).select("hadm_id"),
            ["hadm_id"],
        )
        counts = count_by_label(
            cohort_labevents, filter_by_kind(d_codes, "lab"), "itemid", COUNT_COLUMN
        )
        get_lab_counts_log(batch_df.sparkSession, destination).append(counts, batch_id)

    return destination.for_each_batch(labevents, process_batch)


def read_lab_ranking(spark: SparkSession, destination: Destination) -> DataFrame:
    """Return the stored counts with a 1-based ``rank``, by count descending and then by label with nulls first."""
    counts = get_lab_counts_log(spark, destination).read()
    ranked, _ = number_rows(
        counts, [F.desc(COUNT_COLUMN), F.asc_nulls_first("label")], "rank"
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))
