"""Pivot readings into a wide measurement matrix with one row per admission and timestamp."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.cohorts import length_of_stay
from wardlens.functions.arrays import densify, alias_with_element_names
from wardlens.measurements.forward_fill import fill_forward
from wardlens.measurements.readings import TIME_KEY, UNLISTED, Readings
from wardlens.operators.joins import lookup_join
from wardlens.sources.schemas import ADMISSION_KEY

FillStrategy = Literal["zero", "forward", "none"]
_FILL_VALUES = {"zero": 0.0, "none": None}


def build_item_matrix(readings: Readings, fill: FillStrategy = "zero") -> DataFrame:
    """Build an ``item_values`` array of per-item means for each admission and timestamp with a reading.

    Missing values are 0 with ``zero`` and null with ``none``. With ``forward``, they take the item's
    last value in the admission, or 0 before its first observation.
    """
    return _densify(
        _build_sparse_rows(readings).drop("unlisted_readings"), readings, fill
    )


def build_listed_item_matrix(readings: Readings) -> DataFrame:
    """Build the zero-filled item matrix with a per-row ``unlisted_readings`` count."""
    return _densify(_build_sparse_rows(readings), readings, "zero")


def build_measurement_matrix(
    readings: Readings, admissions: DataFrame, fill: FillStrategy = "zero"
) -> DataFrame:
    """Build the item matrix with admit time, discharge time and length of stay (null if no admission matches)."""
    stays_df = admissions.select(
        *ADMISSION_KEY, "admittime", "dischtime", length_of_stay()
    )
    sparse_df = _build_sparse_rows(readings).drop("unlisted_readings")
    return _densify(
        lookup_join(
            sparse_df, stays_df, ADMISSION_KEY, "left", skewed_like=readings.rows
        ),
        readings,
        fill,
    )


def _build_sparse_rows(readings: Readings) -> DataFrame:
    """Aggregate to one row per admission and timestamp, with ``entries`` for the listed items that were measured."""
    item_means_df = readings.slotted.groupBy(*TIME_KEY, "slot").agg(
        F.avg("valuenum").alias("value"), F.count("*").alias("readings")
    )
    is_listed = F.col("slot") != UNLISTED
    entry = F.when(is_listed, F.struct("slot", F.array("value").alias("values")))
    # Each time key now has at most one row per item, and these rows are cheaper to shuffle than partial lists.
    return (
        readings.by_time(item_means_df)
        .groupBy(*TIME_KEY)
        .agg(
            F.sort_array(F.collect_list(entry)).alias("entries"),
            F.sum(F.when(is_listed, 0).otherwise(F.col("readings"))).alias(
                "unlisted_readings"
            ),
        )
    )


def _densify(sparse_df: DataFrame, readings: Readings, fill: FillStrategy) -> DataFrame:
    """Replace sparse ``entries`` with dense ``item_values``. Run this last to avoid shuffling fill values."""
    num_items = len(readings.items)
    other_cols = sparse_df.drop(*TIME_KEY, "entries").columns
    if fill == "forward":
        array_cols = {
            "slots": F.col("entries.slot"),
            "values": F.flatten("entries.values"),
        }
        df = fill_forward(sparse_df.withColumns(array_cols).drop("entries"), num_items)
        values = F.col("item_values")
    else:
        df = sparse_df
        values = densify("entries", num_items, gap=_FILL_VALUES[fill])
    return df.select(
        *TIME_KEY,
        alias_with_element_names(values, "item_values", readings.item_names),
        *other_cols,
    )


def with_item_columns(matrix_df: DataFrame, item_names: Sequence[str]) -> DataFrame:
    """Replace ``item_values`` with one named column per item."""
    item_exprs = (
        f"item_values[{slot}] AS `{name}`" for slot, name in enumerate(item_names)
    )
    return matrix_df.selectExpr("*", *item_exprs).drop("item_values")
