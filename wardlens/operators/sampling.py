"""Exact-size random samples and dataset splits.

Rows are selected in order of a seeded hash of their unique key, so the result is deterministic
for a given seed, regardless of how the input is ordered, partitioned or recomputed.
"""

import math
from collections.abc import Mapping
from fractions import Fraction
from functools import cache

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardlens.operators.summaries import first_rows

SEED = 42
TEST_ONLY = {"test": 0.2}
VALIDATION_ONLY = {"validation": 0.2}
TEST_AND_VALIDATION = {"test": 0.2, "validation": 0.2}

_LOWEST_HASH = -(2**63)
_HASH_BITS = 64
_DIGIT_BITS = 12


def random_sort_keys(key_col: str, seed: int = SEED) -> list[Column]:
    """Return sort keys that give a reproducible random row order."""
    return [F.xxhash64(F.lit(seed), key_col), F.col(key_col)]


def sample_exactly(df: DataFrame, key_col: str, n: int, seed: int = SEED) -> DataFrame:
    """Sample ``n`` rows without replacement, or all if there are fewer, numbered in a ``draw`` column."""
    return first_rows(df, random_sort_keys(key_col, seed), n, "draw")


def split_exactly(
    df: DataFrame,
    key_col: str,
    holdout_fractions: Mapping[str, float],
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column, using a few scans of the key column and no shuffle of the input rows.

    Each holdout split in turn takes its fraction of the remaining rows, rounded up. The rest
    are labeled ``train``. The key must be an integer to rule out hash collisions.
    """
    key_hash, _ = random_sort_keys(key_col, seed)

    @cache
    def compute_histogram(min_hash: int, num_bits: int) -> list[Row]:
        """Count rows per hash prefix in the range ``[min_hash, min_hash + 2**num_bits)``."""
        prefix = F.shiftright(key_hash, max(num_bits - _DIGIT_BITS, 0))
        return sorted(
            df.filter(key_hash.between(min_hash, min_hash + 2**num_bits - 1))
            .groupBy(prefix)
            .count()
            .collect()
        )

    def find_hash_threshold(
        rank: int, min_hash: int = _LOWEST_HASH, num_bits: int = _HASH_BITS
    ) -> int:
        """Use radix selection to find a threshold with exactly ``rank`` hashes at or below it."""
        remaining_bits = max(num_bits - _DIGIT_BITS, 0)
        for prefix, count in compute_histogram(min_hash, num_bits):
            if rank < count and remaining_bits:
                return find_hash_threshold(
                    rank, prefix << remaining_bits, remaining_bits
                )
            if rank <= count:
                break
            rank -= count
        return ((prefix + 1) << remaining_bits) - 1

    row_count = sum(count for _, count in compute_histogram(_LOWEST_HASH, _HASH_BITS))
    assigned_count, split_exprs = 0, []
    for split_name, fraction in holdout_fractions.items():
        assigned_count += math.ceil(
            Fraction(str(fraction)) * (row_count - assigned_count)
        )
        if assigned_count:
            split_exprs.append(
                F.when(key_hash <= find_hash_threshold(assigned_count), split_name)
            )
    return df.withColumn("split", F.coalesce(*split_exprs, F.lit("train")))


def filter_by_split(df: DataFrame, *split_names: str) -> DataFrame:
    """Return the rows that ``split_exactly`` assigned to any of the given splits."""
    return df.filter(F.col("split").isin(*split_names))
