"""Streaming aggregations of bedside readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlens.measurements.readings import TIME_KEY, filter_valid_events
from wardlens.measurements.windows import window_stats, zero_if_equal
from wardlens.sources.storage import materialize
from wardlens.streaming.runner import Destination
from wardlens.streaming.segments import SegmentLog

MEANS_SCHEMA = """
    subject_id bigint, hadm_id bigint, charttime timestamp_ntz, itemid bigint, readings bigint,
    mean_value double
"""
WINDOW_STATS_SCHEMA = """
    hadm_id bigint, window_start int, itemid bigint, readings bigint, mean_value double,
    min_value double, max_value double, std_value double
"""


def get_means_log(spark: SparkSession, destination: Destination) -> SegmentLog:
    """Return the segment log of means written by ``start_measurement_means_stream``."""
    return SegmentLog(spark, destination.table, MEANS_SCHEMA, _merge_means)


def get_seen_row_ids_log(spark: SparkSession, destination: Destination) -> SegmentLog:
    """Return the log of row IDs processed by ``start_measurement_means_stream``, partitioned by measurement period."""
    return SegmentLog(
        spark,
        f"{destination.folder}/row_ids",
        "row_id bigint, period date",
        partition_by=["period"],
    )


def start_measurement_means_stream(
    chartevents: DataFrame, destination: Destination, period: str = "day"
) -> StreamingQuery:
    """Start a stream that maintains the mean value per admission, time and item, deduplicating by ``row_id``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_ids_log = get_seen_row_ids_log(batch_df.sparkSession, destination)
        period_start = F.date_trunc(period, "charttime").cast("date").alias("period")
        readings = filter_valid_events(batch_df).select(
            "row_id", *TIME_KEY, "itemid", "valuenum"
        )
        new_readings = materialize(
            _deduplicate_readings(
                readings, period_start, seen_ids_log.read(through=batch_id - 1)
            )
        )
        batch_means = new_readings.groupBy(*TIME_KEY, "itemid").agg(
            F.count("*").alias("readings"), F.avg("valuenum").alias("mean_value")
        )
        seen_ids_log.append(new_readings.select("row_id", period_start), batch_id)
        get_means_log(batch_df.sparkSession, destination).append(
            batch_means, batch_id, is_even=True
        )

    return destination.for_each_batch(chartevents, process_batch)


def _deduplicate_readings(
    readings: DataFrame, period_start: Column, seen_ids: DataFrame
) -> DataFrame:
    """Deduplicate readings within the batch and against ``seen_ids``, reusing one shuffle by ``row_id`` for both.

    Redelivered rows are exact copies, so only the batch's periods and ID range are read from ``seen_ids``.
    """
    periods, min_row_id, max_row_id = readings.agg(
        F.collect_set(period_start), F.min("row_id"), F.max("row_id")
    ).first()
    candidate_ids = seen_ids.filter(
        F.col("period").isin(periods) & F.col("row_id").between(min_row_id, max_row_id)
    )
    return (
        readings.repartition("row_id").distinct().join(candidate_ids, "row_id", "anti")
    )


def _merge_means(rows: DataFrame) -> DataFrame:
    weighted_sum = F.sum(F.col("readings") * F.col("mean_value"))
    return rows.groupBy(*TIME_KEY, "itemid").agg(
        F.sum("readings").alias("readings"),
        (weighted_sum / F.sum("readings")).alias("mean_value"),
    )


def read_measurement_means(spark: SparkSession, destination: Destination) -> DataFrame:
    """Read the output table of ``start_measurement_means_stream``."""
    return get_means_log(spark, destination).read()


def get_window_stats_log(spark: SparkSession, destination: Destination) -> SegmentLog:
    """Return the segment log written by ``start_window_stats_stream``."""
    return SegmentLog(spark, destination.table, WINDOW_STATS_SCHEMA, _merge_stats)


def start_window_stats_stream(
    chartevents: DataFrame, admissions: DataFrame, destination: Destination
) -> StreamingQuery:
    """Start a stream that maintains statistics for each admission's first three days, including duplicate rows."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_stats = window_stats(
            filter_valid_events(batch_df), admissions, ["itemid"]
        )
        get_window_stats_log(batch_df.sparkSession, destination).append(
            batch_stats, batch_id
        )

    return destination.for_each_batch(chartevents, process_batch)


def _merge_stats(rows: DataFrame) -> DataFrame:
    """Merge each key's partial statistics (at most one row per segment) using the method of Chan et al. (1983)."""
    count = F.col("readings")
    mean = F.col("mean_value")
    merged_stats = rows.groupBy("hadm_id", "window_start", "itemid").agg(
        F.sum(count).alias("readings"),
        (F.sum(count * mean) / F.sum(count)).alias("mean_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum((count - 1) * F.pow(F.coalesce("std_value", F.lit(0.0)), 2)).alias(
            "within"
        ),
        F.collect_list(F.struct(count, mean)).alias("parts"),
    )
    sum_of_squares = F.aggregate(
        "parts",
        "within",
        lambda acc, part: acc + part["readings"] * F.pow(part["mean_value"] - mean, 2),
    )
    stddev = zero_if_equal(
        F.sqrt(F.try_divide(sum_of_squares, count - 1)),
        F.col("min_value"),
        F.col("max_value"),
    )
    return merged_stats.withColumn("std_value", stddev).drop("within", "parts")


def read_window_stats(spark: SparkSession, destination: Destination) -> DataFrame:
    """Read the output table of ``start_window_stats_stream``."""
    return get_window_stats_log(spark, destination).read()
