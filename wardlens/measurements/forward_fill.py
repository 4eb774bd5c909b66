"""Forward-fill item values within admissions of any length.

A window function would need one expression per item, shuffle the dense matrix, and process a long
admission in a single task. Instead, the sparse rows are sorted into blocks and each block is streamed
through NumPy. A block's first row is seeded with its admission's last values from earlier blocks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from wardlens.functions.matrices import from_matrix
from wardlens.measurements.readings import TIME_KEY
from wardlens.operators.joins import lookup_join, with_accurate_size_stats
from wardlens.operators.ordering import BLOCK, ROW, sorted_blocks
from wardlens.session import get_broadcast_threshold, estimate_size_bytes
from wardlens.sources.schemas import ADMISSION_KEY
from wardlens.sources.storage import stage

# The admission key and each item's last observed value (NaN if not yet observed).
_FillState = tuple[list[int], np.ndarray]


def fill_forward(sparse_df: DataFrame, num_items: int) -> DataFrame:
    """Convert each row's sparse ``slots`` and ``values`` into a dense, forward-filled ``item_values`` array.

    An item is 0 until its first observation in the admission.
    """
    blocks_df = sorted_blocks(sparse_df, TIME_KEY).rows.select(
        BLOCK, ROW, *sparse_df.columns
    )
    carried_df = stage(_get_carried_values(blocks_df), "inherited")
    if estimate_size_bytes(carried_df) <= get_broadcast_threshold(
        sparse_df.sparkSession
    ):
        joined_df = blocks_df.join(F.broadcast(carried_df), [BLOCK, ROW], "left")
    else:
        joined_df = (
            blocks_df.join(carried_df, [BLOCK, ROW], "left")
            .repartition(BLOCK)
            .sortWithinPartitions(BLOCK, ROW)
        )
    other_cols = sparse_df.drop("slots", "values").columns

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = [0] * len(ADMISSION_KEY), np.full(num_items, np.nan)
        for batch in batches:
            values, state = _fill_batch(batch, state)
            values = from_matrix(np.where(np.isnan(values), 0.0, values))
            yield batch.select(other_cols).append_column("item_values", values)

    return joined_df.mapInArrow(
        fill,
        sparse_df.select(other_cols).schema.add("item_values", ArrayType(DoubleType())),
    )


def _get_carried_values(blocks_df: DataFrame) -> DataFrame:
    """For each block's first row, return its admission's previously observed slots and their latest values."""
    first_rows_df = with_accurate_size_stats(
        blocks_df.filter(F.col(ROW) == 0).select(*ADMISSION_KEY, BLOCK)
    )
    item_key = [*ADMISSION_KEY, "slots"]
    last_values_df = (
        lookup_join(
            blocks_df, first_rows_df.drop(BLOCK).distinct(), ADMISSION_KEY, "semi"
        )
        .select(*ADMISSION_KEY, BLOCK, ROW, F.inline(F.arrays_zip("slots", "values")))
        .groupBy(*item_key, BLOCK)
        .agg(F.max_by("values", ROW).alias("value"))
    )
    placeholders_df = (
        last_values_df.select(*item_key).distinct().join(first_rows_df, ADMISSION_KEY)
    )
    preceding_window = (
        Window.partitionBy(*item_key)
        .orderBy(BLOCK)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        last_values_df.unionByName(placeholders_df, allowMissingColumns=True)
        .withColumn("known", F.last("value", ignorenulls=True).over(preceding_window))
        .filter(F.isnull("value") & F.isnotnull("known"))
        .groupBy(BLOCK, F.lit(0).cast("long").alias(ROW))
        .agg(
            F.collect_list("slots").alias("known_slots"),
            F.collect_list("known").alias("known_values"),
        )
    )


def _fill_batch(
    batch: pa.RecordBatch, state: _FillState
) -> tuple[np.ndarray, _FillState]:
    """Return the forward-filled rows and the updated state. Internally, row 0 holds the incoming state."""
    prev_key, prev_values = state
    keys = np.vstack(
        [prev_key, np.column_stack([batch[key].to_numpy() for key in ADMISSION_KEY])]
    )
    values = np.full((len(keys), len(prev_values)), np.nan)
    values[0] = prev_values
    for slots_col, values_col in (("known_slots", "known_values"), ("slots", "values")):
        row_indices = batch[slots_col].value_parent_indices().to_numpy()
        values[row_indices + 1, batch[slots_col].flatten().to_numpy()] = (
            batch[values_col].flatten().to_numpy()
        )

    is_admission_start = (keys != np.roll(keys, 1, axis=0)).any(axis=1, keepdims=True)
    source_indices = np.arange(len(values))[:, None] * (
        is_admission_start | ~np.isnan(values)
    )
    filled = np.take_along_axis(values, np.maximum.accumulate(source_indices), axis=0)
    return filled[1:], (keys[-1].tolist(), filled[-1])
