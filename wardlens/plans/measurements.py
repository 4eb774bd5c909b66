"""Queries on bedside readings and lab results."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.measurements import features, matrix, readings, store, windows
from wardlens.operators import imputation
from wardlens.sources.hospital import Hospital
from wardlens.sources.storage import new_scratch_path


def measurement_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot readings to one row per admission and timestamp, filling missing values with zero."""
    tables = Hospital(spark, folder)
    measurements = readings.Readings(tables.chartevents, tables.labevents)
    return matrix.build_measurement_matrix(measurements, tables.admissions)


def stored_measurement_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Write readings to bucketed storage, then build the measurement matrix without reshuffling them."""
    tables = Hospital(spark, folder)
    return matrix.build_measurement_matrix(
        _store_bucketed_readings(tables), tables.admissions
    )


def stored_admission_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write readings to bucketed storage, then compute ``admission_features`` without reshuffling them."""
    tables = Hospital(spark, folder)
    return features.admission_features(
        _store_bucketed_readings(tables), tables.admissions
    ).standardized()


def stored_windowed_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write readings to bucketed storage, then compute ``windowed_features`` without reshuffling them."""
    tables = Hospital(spark, folder)
    return features.windowed_features(
        _store_bucketed_readings(tables), tables.admissions, tables.patients
    ).standardized()


def _store_bucketed_readings(tables: Hospital) -> store.StoredReadings:
    return store.store_readings(
        store.readings_of(tables), new_scratch_path(tables.spark, "readings")
    )


def measurement_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Build the measurement matrix with one named column per item."""
    tables = Hospital(spark, folder)
    measurements = readings.Readings(tables.chartevents, tables.labevents)
    matrix_df = matrix.build_measurement_matrix(measurements, tables.admissions)
    return matrix.with_item_columns(matrix_df, measurements.item_names)


def listed_item_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the measurement matrix in the code dictionary's fixed item order, including unmeasured items."""
    tables = Hospital(spark, folder)
    items = readings.get_dictionary_items(tables.d_codes)
    return matrix.build_listed_item_matrix(
        readings.Readings(tables.chartevents, tables.labevents, items)
    )


def forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Build the measurement matrix, forward-filling each item within an admission."""
    tables = Hospital(spark, folder)
    measurements = readings.Readings(tables.chartevents, tables.labevents)
    return matrix.build_item_matrix(measurements, fill="forward")


def anchored_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-item statistics of observed readings for each of an admission's first three days."""
    tables = Hospital(spark, folder)
    measurements = readings.Readings(tables.chartevents, tables.labevents)
    return windows.window_stats(
        measurements.rows, tables.admissions, ["source", "itemid"]
    )


def admission_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the standardized mean of each item per admission."""
    tables = Hospital(spark, folder)
    measurements = readings.Readings(tables.chartevents, tables.labevents)
    return features.admission_features(measurements, tables.admissions).standardized()


def windowed_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build standardized features from age and per-item statistics for each of the first three days."""
    tables = Hospital(spark, folder)
    measurements = readings.Readings(tables.chartevents, tables.labevents)
    feature_table = features.windowed_features(
        measurements, tables.admissions, tables.patients
    )
    return feature_table.standardized()


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing bedside readings with the exact per-item median."""
    imputed_df = imputation.impute_median(
        Hospital(spark, folder).chartevents, "valuenum", ["itemid"]
    )
    return imputed_df.select("row_id", "itemid", "was_missing", "valuenum")


def approx_item_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles for each chart and lab item."""
    tables = Hospital(spark, folder)
    return readings.approx_item_quartiles(tables.chartevents, tables.labevents)
