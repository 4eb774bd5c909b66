"""Spark session configuration, size estimation and execution helpers."""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_TABLE_SCANS = ("LogicalRelation", "HiveTableRelation", "DataSourceV2ScanRelation")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session tuned for this library; the library also runs on any other session."""
    merged = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("wardlens").config(map=merged).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without triggering a job."""
    try:
        return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    except ValueError:
        # Joins multiply size estimates, so a long chain can exceed Python's digit limit for parsing ints.
        return sys.maxsize


def get_largest_scan_bytes(frame: DataFrame) -> int:
    """Return the size of the largest table scan in a DataFrame's plan, ignoring unknown sizes."""
    leaves = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    sizes = (
        source.stats().sizeInBytes()
        for source in sources
        if source.nodeName() in _TABLE_SCANS
    )
    return max((size for size in sizes if size < sys.maxsize), default=0)


def choose_iteration_partitions(rows: int) -> int:
    """Choose a partition count for iterative training, which incurs task overhead on every iteration.

    Task count and rows per task grow together. The count depends only on the number of rows, so
    the same data produces the same model on any cluster.
    """
    return max(1, math.isqrt(rows // 100))


@contextmanager
def cached(frame: DataFrame) -> Iterator[None]:
    """Persist a DataFrame for reuse within a ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield
    finally:
        frame.unpersist()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, action: Callable, items: Iterable, max_workers: int = 5
) -> list:
    """Run ``action`` on each item in a thread pool, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
