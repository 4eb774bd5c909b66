"""Efron's partial likelihood and its derivatives, evaluated without shuffling the subjects.

Identical subjects are aggregated into one row weighted by their count, and sorted by time once. Each evaluation
makes two passes over the sorted blocks. The first reduces every block to a summary (outline) of at most three
rows, and a scan over the summaries gives each block a carry: the state it needs from later blocks. In the second
pass each block computes the terms for the times that start in it. A time may span any number of blocks, and its
term has a closed form regardless of the number of tied events.

With few blocks, the carries are broadcast. With many, they are computed by a distributed tree scan and each is
sent only to its block's partition. Neither strategy shuffles the subjects.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise, product
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.matrices import to_matrix
from wardlens.functions.numeric import finite_or_null
from wardlens.operators import block_tree
from wardlens.operators.block_tree import (
    SUMMARY_SCHEMA,
    deserialize_summaries,
    reduce_blocks,
    scan_blocks,
    serialize_summaries,
)
from wardlens.operators.ordering import BLOCK, sorted_blocks

MAX_BROADCAST_BYTES = 1 << 24
# Maximum number of tied-event terms to sum exactly. The rest are smooth enough to approximate by an integral.
MAX_EXACT_TERMS = 256

# At most three time points and their sums.
BlockSummary = tuple[np.ndarray, np.ndarray]
# The merged summary of all later blocks, and whether the block's first time started in an earlier block.
BlockCarry = tuple[BlockSummary, bool]
# Contributions to the log likelihood, the score and the information matrix.
LikelihoodTerms = tuple[float, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LikelihoodEvaluation:
    """The log likelihood, its gradient and the observed information at one point."""

    value: float
    score: np.ndarray
    information: np.ndarray

    @property
    def is_finite(self) -> bool:
        """Whether the log likelihood and information are finite; False if a hazard overflowed."""
        return bool(np.isfinite(self.value) and np.isfinite(self.information).all())


@dataclass(frozen=True)
class _TimeSums:
    """Per-time aggregates: the event count, the moments of all subjects, and those of subjects with an event.

    A subject's moments are its weight times its hazard ``exp(x . beta)`` times the outer product of ``(1, *x)``.
    """

    times: np.ndarray
    sums: np.ndarray

    @classmethod
    def merged(cls, times: np.ndarray, columns: Iterable[np.ndarray]) -> Self:
        unique_times, indices = np.unique(times, return_inverse=True)
        return cls(
            unique_times,
            np.column_stack([np.bincount(indices, column) for column in columns]),
        )

    def outline(self) -> BlockSummary:
        """Return a summary that merges all times between the first and the last into one row."""
        times = self.times.copy()
        times[1:-1] = times[1:2]
        merged = self.merged(times, self.sums.T)
        return merged.times, merged.sums

    def followed_by(self, times: np.ndarray, sums: np.ndarray) -> Self:
        """Merge these sums with those of later blocks."""
        return self.merged(np.append(self.times, times), np.vstack([self.sums, sums]).T)


class PartialLikelihood:
    """The Cox partial likelihood on covariates standardized by ``centres`` and ``scales``."""

    def __init__(
        self, subjects: DataFrame, duration: str, event: str, covariates: Sequence[str]
    ):
        feature_cols = [f"x{i}" for i in range(len(covariates))]
        feature_exprs = [
            finite_or_null(F.col(name).cast("double")) for name in covariates
        ]
        complete_cases = subjects.select(
            duration, F.col(event).cast("boolean"), *feature_exprs
        )
        complete_cases = complete_cases.toDF("time", "event", *feature_cols).dropna()
        weighted = complete_cases.groupBy(complete_cases.columns).agg(
            F.count("*").alias("weight")
        )
        blocks = sorted_blocks(weighted, ["time", *feature_cols], in_memory=True)
        weight = F.col("weight")
        self.subjects, self.events, self.centres, scales = blocks.rows.agg(
            F.zeroifnull(F.sum(weight)),
            F.zeroifnull(F.sum(F.when(F.col("event"), weight))),
            F.array(*(F.sum(weight * F.col(x)) / F.sum(weight) for x in feature_cols)),
            F.array(
                *(
                    F.when(F.min(x) < F.max(x), F.stddev_pop(x)).otherwise(1.0)
                    for x in feature_cols
                )
            ),
        ).first()
        self.scales = np.array(scales)
        feature_stats = zip(feature_cols, self.centres, scales, strict=True)
        standardized = (
            (F.col(name) - mean) / scale for name, mean, scale in feature_stats
        )
        self.blocks = blocks.rows.select(
            BLOCK, "time", "event", "weight", F.array(*standardized).alias("x")
        )
        self.block_count = blocks.count
        carry_bytes = blocks.count * 64 * (len(feature_cols) + 1) ** 2
        self.broadcasts = (
            blocks.count <= block_tree.FAN_IN and carry_bytes <= MAX_BROADCAST_BYTES
        )
        if not self.broadcasts:
            self.blocks = self._in_place(self.blocks).sortWithinPartitions(BLOCK)

    def at(self, beta: np.ndarray) -> LikelihoodEvaluation:
        """Evaluate the likelihood at ``beta``. Cache ``blocks`` before evaluating it at many points."""
        outlines = self._per_block(lambda block: _summarize_block(block, beta))
        aggregate_terms = (
            self._terms_by_broadcast if self.broadcasts else self._terms_by_tree
        )
        return LikelihoodEvaluation(*aggregate_terms(outlines, beta))

    def _terms_by_broadcast(
        self, outlines: DataFrame, beta: np.ndarray
    ) -> LikelihoodTerms:
        summaries = deserialize_summaries(outlines.toArrow())
        sc = self.blocks.sparkSession.sparkContext
        carries = sc.broadcast(
            dict(zip(summaries, _carries(list(summaries.values()), None), strict=True))
        )
        try:
            terms = self._per_block(
                lambda block: _compute_efron_terms(
                    block, *carries.value[_get_block_id(block)], beta
                )
            )
            return reduce_blocks(terms, self.block_count, _sum_terms)
        finally:
            carries.destroy()

    def _terms_by_tree(self, outlines: DataFrame, beta: np.ndarray) -> LikelihoodTerms:
        def compute_block_terms(block: pa.Table, carry: pa.Table) -> pa.Table:
            block_id = _get_block_id(block)
            with np.errstate(all="ignore"):
                return serialize_summaries(
                    {
                        block_id: _compute_efron_terms(
                            block, *deserialize_summaries(carry)[block_id], beta
                        )
                    }
                )

        carries = self._in_place(
            scan_blocks(outlines, self.block_count, _merge_block_summaries, _carries)
        )
        terms = (
            self.blocks.groupBy(BLOCK)
            .cogroup(carries.groupBy(BLOCK))
            .applyInArrow(compute_block_terms, SUMMARY_SCHEMA)
        )
        return reduce_blocks(terms, self.block_count, _sum_terms)

    def _in_place(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self.block_count, BLOCK)

    def _per_block(self, summarize: Callable[[pa.Table], Any]) -> DataFrame:
        def summarize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if buffered_batches := list(batches):
                block = pa.Table.from_batches(buffered_batches)
                with np.errstate(all="ignore"):
                    yield from serialize_summaries(
                        {_get_block_id(block): summarize(block)}
                    ).to_batches()

        return self.blocks.mapInArrow(summarize_partition, SUMMARY_SCHEMA)


def _get_block_id(block: pa.Table) -> int:
    return block[BLOCK][0].as_py()


def _compute_time_sums(block: pa.Table, beta: np.ndarray) -> _TimeSums:
    x = to_matrix(block["x"])
    event = block["event"].to_numpy()
    weights = block["weight"].to_numpy()
    hazard = weights * np.exp(x @ beta)
    augmented_x = [1.0, *x.T]
    moments = (
        weight * a * b
        for weight, a, b in product([hazard, hazard * event], augmented_x, augmented_x)
    )
    return _TimeSums.merged(block["time"].to_numpy(), chain([weights * event], moments))


def _summarize_block(block: pa.Table, beta: np.ndarray) -> BlockSummary:
    return _compute_time_sums(block, beta).outline()


def _merge_block_summaries(outlines: Sequence[BlockSummary]) -> BlockSummary:
    """Merge the summaries of adjacent blocks into one."""
    times, sums = zip(*outlines, strict=True)
    return _TimeSums.merged(np.concatenate(times), np.vstack(sums).T).outline()


def _carries(
    outlines: Sequence[BlockSummary], carry: BlockCarry | None
) -> list[BlockCarry]:
    """Compute the carry of each block in a contiguous group from the group's ``carry`` (None at the root)."""
    times, sums = outlines[0]
    tail, continues_previous = carry or ((times[:0], sums[:0]), False)
    suffixes = list(
        accumulate(
            outlines[:0:-1],
            lambda acc, summary: _merge_block_summaries([summary, acc]),
            initial=tail,
        )
    )
    boundary_ties = (
        prev_times[-1] == next_times[0]
        for (prev_times, _), (next_times, _) in pairwise(outlines)
    )
    return list(
        zip(reversed(suffixes), [continues_previous, *boundary_ties], strict=True)
    )


def _sum_terms(terms: Sequence[LikelihoodTerms]) -> LikelihoodTerms:
    with np.errstate(all="ignore"):
        return tuple(map(sum, zip(*terms, strict=True)))


def _compute_efron_terms(
    block: pa.Table, suffix: BlockSummary, continues_previous: bool, beta: np.ndarray
) -> LikelihoodTerms:
    """Compute the likelihood terms for a block's events and for the risk sets of the times that start in it.

    For the k-th of d tied events, k/d of their total hazard is removed from the risk set. The remaining mean
    moments equal those of the events, plus a factor increasing in k times the difference between the full risk
    set's mean moments and the events'.
    """
    time_sums = _compute_time_sums(block, beta)
    totals = time_sums.followed_by(*suffix).sums
    exit_sums, event_sums = np.moveaxis(
        totals[:, 1:].reshape(len(totals), 2, len(beta) + 1, -1), 1, 0
    )
    idx = np.flatnonzero(
        totals[int(continues_previous) : len(time_sums.times), 0]
    ) + int(continues_previous)
    events = totals[idx, 0]
    at_risk = np.cumsum(exit_sums[::-1], axis=0)[::-1][idx]
    event_sums = event_sums[idx]
    log_factors, factors, squares = tied_factor_sums(
        events, events * at_risk[:, 0, 0] / event_sums[:, 0, 0]
    )

    event_moments = event_sums / event_sums[:, :1, :1]
    moment_diffs = at_risk / at_risk[:, :1, :1] - event_moments
    moments = np.tensordot(events, event_moments, 1) + np.tensordot(
        factors, moment_diffs, 1
    )
    means = event_moments[:, 0, 1:]
    shifts = moment_diffs[:, 0, 1:]
    products = (events * means.T + factors * shifts.T) @ means + (
        factors * means.T + squares * shifts.T
    ) @ shifts
    observed = (block["weight"].to_numpy() * block["event"].to_numpy()) @ to_matrix(
        block["x"]
    )
    log_likelihood = (
        observed @ beta - events @ np.log(at_risk[:, 0, 0]) + log_factors.sum()
    )
    return float(log_likelihood), observed - moments[0, 1:], moments[1:, 1:] - products


def tied_factor_sums(events: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum ``log(f)``, ``f`` and ``f**2`` over ``0 <= k < events``, where ``f = size / (size - k)``.

    The largest ``MAX_EXACT_TERMS`` terms are summed exactly; the rest use the Euler-Maclaurin approximation.
    """
    sums = np.zeros((3, len(events)))
    min_denom = (sizes - events).clip(0) + 1
    active = np.arange(len(events))
    for term in range(int(min(events.max(initial=0), MAX_EXACT_TERMS))):
        factors = sizes[active] / (min_denom[active] + term)
        sums[:, active] += np.log(factors), factors, factors**2
        active = active[events[active] > term + 1]

    size = sizes[active]
    count = events[active] - MAX_EXACT_TERMS
    low = min_denom[active] + MAX_EXACT_TERMS - 0.5
    high = low + count
    log_ratio = np.log1p(count / low)
    sums[:, active] += (
        count * (1 + np.log(size / high)) - low * log_ratio + (1 / high - 1 / low) / 24,
        size * (log_ratio + (high**-2 - low**-2) / 24),
        size**2 * (count / (low * high) + (high**-3 - low**-3) / 12),
    )
    return sums
