"""Distributed ranking and running aggregates for data too large to sort in one task.

A standard window sends each group, or the whole table, through a single task. Here the rows are
range-partitioned into sorted blocks. Each block is processed independently, and only per-block
summaries are exchanged between them.
"""

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.arrays import array_literal
from wardlens.functions.numeric import as_column
from wardlens.session import choose_iteration_partitions
from wardlens.sources.storage import materialize

BLOCK, ROW, GROUP = "_block", "_row", "_group"
IN_MEMORY_ROWS = 5_000_000
MAX_BROADCAST_BLOCKS = 100_000

# monotonically_increasing_id stores the row index within a partition in its low 33 bits.
_ROW_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate over a group's rows up to the current row, or from it if ``reverse``."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    reverse: bool = False

    def over(
        self, value: Column | str, partition_cols: Sequence[str], order: str, last: int
    ) -> Column:
        """Apply the aggregate over a window frame that ends ``last`` rows after the current row."""
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc(order) if self.reverse else order
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, last)
        )


def running_sum(value: Column | str, reverse: bool = False) -> RunningAggregate:
    """Define a cumulative sum up to the current row, or from it onward if ``reverse``."""
    return RunningAggregate(as_column(value), F.sum, operator.add, reverse)


def running_product(value: Column | str) -> RunningAggregate:
    """Define a cumulative product up to the current row."""
    return RunningAggregate(as_column(value), F.product, operator.mul)


@dataclass(frozen=True)
class SortedBlocks:
    """Rows sorted into ``count`` blocks, with a block ID (``BLOCK``) and an index within it (``ROW``)."""

    rows: DataFrame
    count: int

    @property
    def are_few(self) -> bool:
        """Whether per-block summaries can be collected or broadcast. If not, a shuffle join is used."""
        return self.count <= MAX_BROADCAST_BLOCKS

    def with_running(self, aggregates: Mapping[str, RunningAggregate]) -> Self:
        """Add running aggregate columns, which ignore nulls and reset for each group."""
        partial_df = self.rows.withColumns(
            {
                name: agg.over(agg.value, [GROUP, BLOCK], ROW, 0)
                for name, agg in aggregates.items()
            }
        )
        if self.count <= 1:
            return replace(self, rows=partial_df)

        def apply_carry(name: str) -> Column:
            carry = F.col("_carry")[name]
            partial = F.col(name)
            return F.coalesce(aggregates[name].combine(carry, partial), carry, partial)

        carry_df = self._carries(aggregates)
        joined_df = partial_df.join(
            F.broadcast(carry_df) if self.are_few else carry_df, [GROUP, BLOCK], "left"
        )
        combined_df = joined_df.withColumns(
            {name: apply_carry(name) for name in aggregates}
        )
        return replace(self, rows=combined_df.drop("_carry"))

    def _carries(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        """Compute each group's carry-in per block: the aggregate of its earlier blocks (later if reversed).

        Only a block's first and last groups can span blocks, so there are at most two rows per block.
        """
        block_totals_df = self.rows.groupBy(GROUP, BLOCK).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        carry_exprs = (
            agg.over(name, [GROUP], BLOCK, -1).alias(name)
            for name, agg in aggregates.items()
        )
        spans_blocks = F.count("*").over(Window.partitionBy(GROUP)) > 1
        carry = F.when(spans_blocks, F.struct(*carry_exprs)).alias("_carry")
        return block_totals_df.select(GROUP, BLOCK, carry).filter(F.isnotnull("_carry"))


def sorted_blocks(
    df: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    in_memory: bool = False,
) -> SortedBlocks:
    """Range-partition and sort by the group columns ``by``, then ``order``, with one partition per block.

    A large group can span multiple blocks, provided that ``order`` distinguishes its rows.
    Set ``in_memory`` if a task will load a whole block. Blocks are then sized by row count: at most
    one per core, unless more are needed to limit each to roughly ``IN_MEMORY_ROWS`` rows.
    """
    sort_keys = [*by, *order]
    if in_memory:
        df = materialize(df)
        row_count = df.count()
        parallelism = min(
            choose_iteration_partitions(row_count),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        num_blocks = max(parallelism, math.ceil(row_count / IN_MEMORY_ROWS))
        partitioned_df = df.repartitionByRange(num_blocks, *sort_keys)
    else:
        partitioned_df = df.repartitionByRange(*sort_keys)
    index_cols = {
        BLOCK: F.spark_partition_id(),
        ROW: F.monotonically_increasing_id().bitwiseAND(_ROW_MASK),
        GROUP: F.struct(*by) if by else F.lit(0),
    }
    # Materialize because Spark resamples the range boundaries on every evaluation.
    sorted_df = materialize(
        partitioned_df.sortWithinPartitions(*sort_keys).withColumns(index_cols)
    )
    return SortedBlocks(sorted_df, sorted_df.rdd.getNumPartitions())


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str = "position"
) -> tuple[DataFrame, int]:
    """Add a global 1-based row number and return the DataFrame with its row count."""
    blocks = sorted_blocks(df, order)
    if not blocks.are_few:
        return (
            blocks.with_running({output_col: running_sum(F.lit(1))}).rows.drop(
                BLOCK, ROW, GROUP
            ),
            blocks.rows.count(),
        )
    block_sizes = dict(blocks.rows.groupBy(BLOCK).count().collect())
    block_offsets = list(
        accumulate(
            (block_sizes.get(block_id, 0) for block_id in range(blocks.count)),
            initial=0,
        )
    )
    row_number = array_literal(block_offsets, "bigint")[F.col(BLOCK)] + F.col(ROW) + 1
    return (
        blocks.rows.withColumn(output_col, row_number).drop(BLOCK, ROW, GROUP),
        block_offsets[-1],
    )


def ntile(
    df: DataFrame, order: Sequence[Column | str], buckets: int, output_col: str
) -> DataFrame:
    """Assign globally sorted rows to buckets whose sizes differ by at most one, larger buckets first."""
    numbered_df, row_count = number_rows(df, order, output_col)
    base_size, num_large_buckets = divmod(row_count, buckets)
    row_index = F.col(output_col) - 1
    large_bucket_index = F.call_function("div", row_index, F.lit(base_size + 1))
    small_bucket_index = F.call_function(
        "div", row_index - num_large_buckets, F.lit(max(base_size, 1))
    )
    bucket_index = F.when(
        large_bucket_index < num_large_buckets, large_bucket_index
    ).otherwise(small_bucket_index)
    return numbered_df.withColumn(output_col, (bucket_index + 1).cast("int"))
