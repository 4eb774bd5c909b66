"""Exact Harrell's concordance index, computed without materializing subject pairs.

Subjects are first aggregated into cells by time, outcome and risk. The cells are range-partitioned
into blocks by time, and again by risk. A concordant pair then either shares a time block, or
shares only a risk block, or shares neither. The first two cases are counted by sorting within
each block, and the third from the grid of block totals.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.operators.ordering import BLOCK, running_sum, sorted_blocks
from wardlens.operators.summaries import union_all


def concordance_index(
    subjects: DataFrame, duration_col: str, event_col: str, risk_col: str
) -> DataFrame:
    """Return one row with the comparable, concordant, discordant and tied pair counts and the C-index.

    A pair is comparable if the first subject has an event and the second has a longer duration, or
    is censored at the same time. It is concordant if the first has the higher risk; ties count as 0.5.
    """
    complete_cases = subjects.select(
        F.col(duration_col).alias("time"),
        (~F.col(event_col).cast("boolean")).alias("censored"),
        F.col(risk_col).alias("risk"),
    ).dropna()
    cells = complete_cases.groupBy("time", "censored", "risk").agg(
        F.count("*").alias("size"), F.count_if(~F.col("censored")).alias("events")
    )
    time_order = ["time", "censored", "risk"]
    risk_order = ["risk", "time", "censored"]
    by_time = sorted_blocks(cells, time_order, in_memory=True)
    by_risk = sorted_blocks(
        by_time.rows.withColumnRenamed(BLOCK, "time_block"), risk_order, in_memory=True
    )
    cells = by_risk.rows.withColumnRenamed(BLOCK, "risk_block")

    concordant_counts = union_all(
        [
            _count_concordant_within_blocks(cells, "time_block", time_order),
            _count_concordant_within_blocks(
                cells, "risk_block", ["time_block", "risk"]
            ),
            _count_concordant_across_blocks(cells, max(by_time.count, by_risk.count)),
        ]
    )
    counts = _count_comparable_subjects(cells).unionByName(
        concordant_counts.withColumn("kind", F.lit("concordant"))
    )

    def count_pairs(kind: str) -> Column:
        product = F.col("events").cast("decimal(18,0)") * F.col("partners").cast(
            "decimal(18,0)"
        )
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, product)), F.lit(0))

    comparable = count_pairs("comparable")
    concordant = count_pairs("concordant")
    tied = count_pairs("tied")
    return counts.agg(
        comparable.cast("bigint").alias("comparable_pairs"),
        concordant.cast("bigint").alias("concordant_pairs"),
        (comparable - concordant - tied).cast("bigint").alias("discordant_pairs"),
        tied.cast("bigint").alias("tied_pairs"),
        F.try_divide(concordant + tied * 0.5, comparable).alias("concordance"),
    )


def _count_comparable_subjects(cells: DataFrame) -> DataFrame:
    """Count the events and the subjects surviving them at each time, overall and per risk score."""
    cells_by_kind = cells.withColumn("kind", F.explode(F.lit(["comparable", "tied"])))
    risk_key = F.when(F.col("kind") == "tied", F.col("risk")).alias("risk")
    time_counts = cells_by_kind.groupBy("kind", risk_key, "time").agg(
        F.sum("size").alias("size"), F.sum("events").alias("events")
    )
    blocks = sorted_blocks(time_counts, ["time"], by=["kind", "risk"])
    at_risk = blocks.with_running({"at_risk": running_sum("size", reverse=True)}).rows
    return at_risk.select(
        "kind", "events", (F.col("at_risk") - F.col("events")).alias("partners")
    )


def _count_concordant_within_blocks(
    cells: DataFrame, block_col: str, order: Sequence[str]
) -> DataFrame:
    """Return each cell's event count and the number of lower-risk subjects sorted after it in its block."""

    def count_partners(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in order])
        _, ranks = np.unique(table["risk"].to_numpy(), return_inverse=True)
        partners = _sum_later_lower_ranked(ranks, table["size"].to_numpy())
        return pa.table({"events": table["events"], "partners": partners})

    projected = cells.select(block_col, *order, "size", "events")
    return projected.groupBy(block_col).applyInArrow(
        count_partners, "events bigint, partners bigint"
    )


def _sum_later_lower_ranked(ranks: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each element, sum the sizes of all later elements with a lower rank.

    The lower of two ranks has a 0 at their highest differing bit, so each pair is counted at exactly one bit.
    """
    totals = np.zeros_like(sizes)
    for bit in range(int(ranks.max()).bit_length()):
        order = np.argsort(ranks >> (bit + 1), kind="stable")
        prefixes = ranks[order] >> (bit + 1)
        is_bit_set = (ranks[order] >> bit) & 1
        unset_cumsum = np.cumsum(sizes[order] * (1 - is_bit_set))
        last_with_prefix = np.searchsorted(prefixes, prefixes, side="right") - 1
        totals[order] += is_bit_set * (unset_cumsum[last_with_prefix] - unset_cumsum)
    return totals


def _count_concordant_across_blocks(cells: DataFrame, num_blocks: int) -> DataFrame:
    """Per (time block, risk block), count its events and the subjects in later, lower-risk blocks."""
    empty_grid = cells.sparkSession.range(num_blocks * num_blocks).select(
        (F.col("id") / num_blocks).cast("int").alias("time_block"),
        (F.col("id") % num_blocks).alias("risk_block"),
    )
    grid = (
        union_all(
            [cells.select("time_block", "risk_block", "size", "events"), empty_grid]
        )
        .groupBy("time_block", "risk_block")
        .agg(F.sum("size").alias("size"), F.sum("events").alias("events"))
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    later_time_window = (
        Window.partitionBy("risk_block")
        .orderBy(F.desc("time_block"))
        .rowsBetween(*preceding_frame)
    )
    lower_risk_window = (
        Window.partitionBy("time_block")
        .orderBy("risk_block")
        .rowsBetween(*preceding_frame)
    )
    return grid.withColumn("later", F.sum("size").over(later_time_window)).select(
        "events", F.sum("later").over(lower_risk_window).alias("partners")
    )
