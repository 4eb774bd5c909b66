"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.arrays import array_literal
from wardlens.llm.expressions import let, uniform, with_computed_columns
from wardlens.llm.frames import PassthroughFrame
from wardlens.llm.prefix_sums import bucketize_uniform, with_prefix_sum
from wardlens.sources.storage import write_table


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that bids highest for the key.

    A bid depends on the key, the shard and its weight alone, and wins in proportion to the weight.
    So a new or heavier shard takes keys only into itself, and a shard retired by the weight 0 gives
    up only its own. Keys are hashed as text, which makes them stable across integer types.
    """
    if min(weights, default=0) < 0 or not any(weights):
        raise ValueError("Shard weights cannot be negative, and one must be positive.")

    def bids(hashed: Column) -> Column:
        return F.transform(
            array_literal([float(weight) for weight in weights], "double"),
            lambda weight, shard: F.try_divide(
                F.log(uniform(F.xxhash64(hashed, shard))), weight
            ),
        )

    all_bids = let(F.xxhash64(key.cast("string")), bids)
    return let(
        all_bids, lambda offered: F.array_position(offered, F.array_max(offered)) - 1
    ).cast("int")


def assign_shards(
    records: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add each record's ``shard``, and its ``slot`` there, gapless from 0.

    Slots follow a hash of the whole record, so a shard is a reproducible shuffle, numbered by many
    tasks at once. Records with the same key, or with a null key, share a shard and have slots of their
    own, and so have repeated rows. Other columns may hold anything. No rows give no rows.
    """
    carried = PassthroughFrame(records)
    own_key = F.col(carried.rows.columns[records.columns.index(key)])
    # Maps and variants have no hash of their own.
    content = (
        (
            F.col(name).cast("string")
            if "map<" in kind or "variant" in kind
            else F.col(name)
        )
        for name, kind in carried.rows.dtypes
    )
    rows = with_computed_columns(carried.rows, shard=rendezvous_shard(own_key, weights))
    rows = rows.withColumns(
        {"draw": uniform(F.xxhash64(*content)), "one": F.lit(1).cast("long")}
    )
    rows = rows.withColumn(
        "draw_range", bucketize_uniform(records.sparkSession, F.col("draw"))
    )
    numbered = with_prefix_sum(rows, "one", ["shard", "draw_range"], ["draw"], "slot")
    return carried.restore(numbered, "shard", "slot")


def write_shards(
    sharded: DataFrame, folder: str, name: str, rows_per_file: int = 100_000
) -> DataFrame:
    """Store the result of ``assign_shards`` with a folder per shard, each file in the order of its slots."""
    files = sharded.repartition("shard", F.floor(F.col("slot") / rows_per_file))
    return write_table(
        files.sortWithinPartitions("shard", "slot"),
        folder,
        name,
        partition_by=["shard"],
    )
