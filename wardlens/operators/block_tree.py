"""Distributed tree reductions and scans over per-block summaries (Blelloch, 1990).

A summary is any picklable value, stored in a row with its block ID. Blocks may be missing, and summaries are
always merged in block order. Neither a task nor the driver receives more than ``FAN_IN`` summaries at once.
"""

import math
import pickle
from collections.abc import Callable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wardlens.operators.ordering import BLOCK
from wardlens.sources.storage import materialize

FAN_IN = 64
SUMMARY_SCHEMA = f"{BLOCK} int, summary binary"

MergeFn = Callable[[list], Any]
DownsweepFn = Callable[[list, Any], list]


def serialize_summaries(summaries: Mapping[int, Any]) -> pa.Table:
    """Serialize summaries keyed by block ID into an Arrow table with ``SUMMARY_SCHEMA``."""
    pickled = pa.array(map(pickle.dumps, summaries.values()), pa.binary())
    return pa.table({BLOCK: pa.array(list(summaries), pa.int32()), "summary": pickled})


def deserialize_summaries(rows: pa.Table) -> dict[int, Any]:
    """Deserialize the output of ``serialize_summaries`` into a dict ordered by block ID."""
    return {
        row[BLOCK]: pickle.loads(row["summary"])
        for row in rows.sort_by(BLOCK).to_pylist()
    }


def reduce_blocks(summaries: DataFrame, count: int, merge: MergeFn) -> Any:
    """Merge the summaries of ``count`` blocks into one. ``merge`` must be associative."""
    while count > FAN_IN:
        summaries = _merge_siblings(summaries, merge)
        count = math.ceil(count / FAN_IN)
    return merge(list(deserialize_summaries(summaries.toArrow()).values()))


def scan_blocks(
    summaries: DataFrame, count: int, merge: MergeFn, downsweep: DownsweepFn
) -> DataFrame:
    """Return each block's carry (the state it needs from other blocks) as rows of ``SUMMARY_SCHEMA``.

    The upsweep merges summaries up to the root. ``downsweep`` then receives each node's child summaries and
    its carry (None at the root), and returns a carry for each child.
    """

    def propagate_carry(children: pa.Table, carry: Any) -> pa.Table:
        child_summaries = deserialize_summaries(children)
        return serialize_summaries(
            dict(
                zip(
                    child_summaries,
                    downsweep(list(child_summaries.values()), carry),
                    strict=True,
                )
            )
        )

    if count <= FAN_IN:
        return _group_by_parent(summaries).applyInArrow(
            lambda children: propagate_carry(children, None), SUMMARY_SCHEMA
        )
    summaries = materialize(summaries)
    parent_carries = scan_blocks(
        _merge_siblings(summaries, merge), math.ceil(count / FAN_IN), merge, downsweep
    )
    cogrouped = _group_by_parent(summaries).cogroup(parent_carries.groupBy(BLOCK))
    return cogrouped.applyInArrow(
        lambda children, parent: propagate_carry(
            children, *deserialize_summaries(parent).values()
        ),
        SUMMARY_SCHEMA,
    )


def _group_by_parent(summaries: DataFrame) -> GroupedData:
    return summaries.withColumn("parent", (F.col(BLOCK) / FAN_IN).cast("int")).groupBy(
        "parent"
    )


def _merge_siblings(summaries: DataFrame, merge: MergeFn) -> DataFrame:
    def merge_children(children: pa.Table) -> pa.Table:
        return serialize_summaries(
            {
                children["parent"][0].as_py(): merge(
                    list(deserialize_summaries(children).values())
                )
            }
        )

    return _group_by_parent(summaries).applyInArrow(merge_children, SUMMARY_SCHEMA)
