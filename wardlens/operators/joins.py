"""Skew-aware joins between fact tables and lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.session import (
    get_broadcast_threshold,
    estimate_size_bytes,
    get_shuffle_partitions,
)
from wardlens.sources.storage import stage

HOT_KEY_THRESHOLD = 0.01
HOT_KEY_SAMPLE_FRACTION = 0.01
_SALT = "_salt"


def with_accurate_size_stats(lookup_df: DataFrame) -> DataFrame:
    """Stage a lookup to get accurate size statistics if its estimate exceeds the broadcast threshold.

    Spark estimates a filtered or aggregated lookup from the size of its source table, so even a
    small one can force a shuffle of the fact table. Once staged, it is sized from its own files.
    """
    spark = lookup_df.sparkSession
    if not 0 < get_broadcast_threshold(spark) < estimate_size_bytes(lookup_df):
        return lookup_df
    return stage(lookup_df.hint("rebalance"), "lookup")


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
    sample_by: str | None = None,
) -> DataFrame:
    """Join ``fact_df`` to a lookup table with few rows per key, as an inner, left, semi or anti join.

    A lookup within the session's broadcast threshold is broadcast. Otherwise, keys whose share of
    fact rows exceeds ``HOT_KEY_THRESHOLD`` are salted: their fact rows are spread across reducers
    and their lookup rows are replicated for each salt. Milder skew is left to adaptive execution.

    Hot keys are detected from a sample, which affects partition balance but never the result. If
    ``fact_df`` is expensive to compute, pass its source table as ``skewed_like`` to sample instead.
    If each source row explodes into many fact rows, such as tokens, pass that row's key as
    ``sample_by``. Sampling then becomes a filter on the key, which Spark pushes below the explode.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A lookup join cannot be of type {how!r}.")
    if estimate_size_bytes(lookup_df) <= get_broadcast_threshold(fact_df.sparkSession):
        return fact_df.join(F.broadcast(lookup_df), list(join_keys), how)

    key_hash = F.xxhash64(
        *(F.col(key).cast(fact_df.schema[key].dataType) for key in join_keys)
    )
    source_df = fact_df if skewed_like is None else skewed_like
    if sample_by:
        sample_df = source_df.filter(
            F.xxhash64(sample_by) % round(1 / HOT_KEY_SAMPLE_FRACTION) == 0
        )
    else:
        sample_df = source_df.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    is_hot_key = key_hash.isin(
        sample_df.select(key_hash.alias("key"))
        .freqItems(["key"], HOT_KEY_THRESHOLD)
        .first()[0]
    )

    # Salting by input partition ID spreads even identical rows and is stable across task retries.
    num_salts = 4 * get_shuffle_partitions(fact_df.sparkSession)
    fact_salt = F.when(is_hot_key, F.spark_partition_id() % num_salts).otherwise(0)
    lookup_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))
    )
    return (
        fact_df.withColumn(_SALT, fact_salt)
        .join(lookup_df.withColumn(_SALT, lookup_salt), [*join_keys, _SALT], how)
        .drop(_SALT)
    )
