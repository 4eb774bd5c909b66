"""Range partitioning by sampled splitters, for records too numerous and too small to be individual Spark rows.

Keys are sampled uniformly from all records and sorted by Spark, and every n-th sample becomes a splitter. This
keeps ranges roughly balanced regardless of key skew. Records are shuffled as compressed payloads, one per sender
and range. If the number of ranges exceeds the fan-out limit, records are routed in multiple hops, and each
task receives only the splitters for its own hop.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count as counting
from typing import Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.runs import group_by_key, to_blobs
from wardlens.operators.ordering import number_rows
from wardlens.session import get_shuffle_partitions
from wardlens.sources.storage import stage

_SAMPLES_PER_RANGE = 256
# Each range has one task. A payload spanning several ranges goes to one of their tasks, chosen by the sender id.
_PAYLOAD_SCHEMA = "receiver int, parcel binary"


class Records(Protocol):
    """An in-memory batch of records within a task."""

    def keys(self) -> np.ndarray:
        """Return one key per record, as a row of at least eight bytes."""

    def parcel(self, indices: np.ndarray) -> object:
        """Return the records at ``indices`` as a payload of plain values and arrays."""


@dataclass(frozen=True)
class RangePartitioner:
    """Partitioning settings: the average records per range and the maximum destinations per task."""

    records: int
    fan_out: int = 512

    def __post_init__(self):
        if self.records < 1 or self.fan_out < 2:
            raise ValueError(
                "A range holds one record or more, and a task sends to two places or more."
            )


def plan_hops(num_partitions: int, max_fan_out: int) -> tuple[int, int]:
    """Return the fewest hops needed to reach ``num_partitions``, and the smallest fan-out for that hop count."""
    hops = next(hops for hops in counting(1) if max_fan_out**hops >= num_partitions)
    return hops, next(
        fan_out for fan_out in counting(1) if fan_out**hops >= num_partitions
    )


def apply_in_ranges(
    rows: DataFrame,
    load: Callable[[Iterable[pa.RecordBatch]], Iterator[Records]],
    merge: Callable[[list], Records],
    finish: Callable[[Records, np.ndarray], pa.Table],
    schema: str,
    ranges: RangePartitioner,
) -> DataFrame:
    """Range-partition the records that ``load`` reads from ``rows``, and apply ``finish`` to each range.

    ``merge`` combines payloads into records. ``finish`` also receives the splitter keys (at most two) that bound
    its range. Records with equal keys share a range, and each range has its own task. ``rows`` is scanned twice.
    """
    splitters, num_ranges = _compute_range_bounds(rows, load, ranges.records)
    hops, fan_out = plan_hops(num_ranges, ranges.fan_out)
    stride, range_id = fan_out ** (hops - 1), F.col("number")
    root_splitters = [
        bytes(key)
        for (key,) in splitters.filter(range_id % stride == 0).select("key").collect()
    ]
    payloads = rows.mapInArrow(
        partial(_route_batches, load, root_splitters, stride), _PAYLOAD_SCHEMA
    )

    def cogroup_by_receiver(payloads: DataFrame, hop_splitters: DataFrame, lanes: int):
        splitter_lists = hop_splitters.groupBy("first").agg(
            F.collect_list("key").alias("keys")
        )
        receivers = F.sequence("first", F.col("first") + lanes - 1).cast("array<int>")
        inputs = payloads, splitter_lists.select(
            F.explode(receivers).alias("receiver"), "keys"
        )
        # Hash partitioning would leave a third of the tasks idle, and give the busiest more ranges as the data grows.
        grouped_payloads, grouped_splitters = (
            df.repartitionById(num_ranges, "receiver").groupBy("receiver")
            for df in inputs
        )
        return grouped_payloads.cogroup(grouped_splitters)

    while stride > 1:
        lanes, stride = stride, stride // fan_out
        inner_splitters = splitters.filter(
            (range_id % stride == 0) & (range_id % lanes != 0)
        )
        cogrouped = cogroup_by_receiver(
            payloads,
            inner_splitters.withColumn("first", range_id - range_id % lanes),
            lanes,
        )
        payloads = cogrouped.applyInArrow(
            _make_receiver(merge, partial(_forward_records, lanes, stride)),
            _PAYLOAD_SCHEMA,
        )
    bounds = splitters.withColumn("first", F.explode(F.array(range_id - 1, range_id)))
    return cogroup_by_receiver(payloads, bounds, 1).applyInArrow(
        _make_receiver(merge, lambda records, keys, _: finish(records, keys)), schema
    )


def _compute_range_bounds(
    rows: DataFrame, load: Callable, records_per_range: int
) -> tuple[DataFrame, int]:
    """Return the splitters (``number`` and start ``key`` of every range but the first) and the number of ranges."""
    sample_interval = math.ceil(records_per_range / _SAMPLES_PER_RANGE)

    def sample_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for records in load(batches):
            keys = records.keys()
            sampled_keys = keys[rng.random(len(keys)) * sample_interval < 1]
            yield pa.record_batch(
                {"key": to_blobs(sampled_keys, np.arange(len(sampled_keys) + 1))}
            )

    samples, num_samples = number_rows(
        stage(rows.mapInArrow(sample_keys, "key binary"), "sampled-keys"),
        ["key"],
        "place",
    )
    spacing = max(
        1,
        min(
            records_per_range // sample_interval,
            num_samples // get_shuffle_partitions(rows.sparkSession),
        ),
    )
    splitters = samples.filter(F.col("place") % spacing == 0)
    return (
        splitters.select(
            (F.col("place") / spacing).cast("long").alias("number"), "key"
        ),
        num_samples // spacing + 1,
    )


def _sort_keys(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sorted(keys)), np.uint8).reshape(
        len(keys), -1 if keys else 0
    )


def _route_batches(
    load: Callable,
    splitters: list[bytes],
    stride: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route records for the first hop. Routing depends only on key and partition id, so retries are deterministic."""
    for records in load(batches):
        yield from _send(
            records, _sort_keys(splitters), 0, TaskContext.get().partitionId(), stride
        ).to_batches()


def _make_receiver(merge: Callable, handler: Callable) -> Callable:
    def receive_payloads(
        group_key: tuple, payloads: pa.Table, splitters: pa.Table
    ) -> pa.Table:
        if not payloads.num_rows:
            return pa.table({})
        records = merge(
            [
                pickle.loads(zstandard.decompress(payload.as_buffer()))
                for payload in payloads["parcel"]
            ]
        )
        keys = splitters["keys"][0].as_py() if splitters.num_rows else []
        return handler(records, _sort_keys(keys), group_key[0].as_py())

    return receive_payloads


def _forward_records(
    lanes: int, stride: int, records: Records, splitters: np.ndarray, receiver: int
) -> pa.Table:
    return _send(records, splitters, receiver - receiver % lanes, receiver, stride)


def _send(
    records: Records,
    splitters: np.ndarray,
    first_receiver: int,
    sender_id: int,
    stride: int,
) -> pa.Table:
    range_indices, order, bounds = group_by_key(
        _find_range_indices(records.keys(), splitters)
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(pickle.dumps(records.parcel(indices)))
        for indices in np.split(order, bounds[1:])[:-1]
    ]
    receivers = (
        first_receiver + stride * range_indices.astype(np.int32) + sender_id % stride
    )
    return pa.table({"receiver": receivers, "parcel": pa.array(payloads, pa.binary())})


def _find_range_indices(keys: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """Count the splitters <= each key. Compares eight-byte prefixes as integers, and full keys only on ties."""
    if not len(splitters):
        return np.zeros(len(keys), np.uint8)
    key_prefixes, splitter_prefixes = (
        rows[:, :8].view(">u8")[:, 0].astype(np.uint64) for rows in (keys, splitters)
    )
    indices = np.searchsorted(splitter_prefixes, key_prefixes, "right")
    is_tied = splitter_prefixes[indices - 1] == key_prefixes
    key_dtype = f"S{keys.shape[1]}"
    indices[is_tied] = np.searchsorted(
        splitters.view(key_dtype)[:, 0], keys[is_tied].view(key_dtype)[:, 0], "right"
    )
    return indices.astype(np.min_scalar_type(len(splitters)))
