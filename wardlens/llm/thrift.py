"""Utilities for limiting executor memory and disk usage when processing large corpora."""

import ctypes
import gc
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from threading import Timer

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from wardlens.session import configured
from wardlens.sources.storage import stage_with_cleanup

# By default, Spark sends workers Arrow batches of 10,000 rows regardless of text length, and keeps the
# shuffle files of a written table until the next garbage collection.
_SPARK_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_IDLE_SECONDS = 1.0


def materialize(
    spark: SparkSession,
    build_df: Callable[[], DataFrame],
    stage_name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write the result of ``build_df`` to the shared staging directory and clean up intermediate data."""
    with configured(spark, _SPARK_CONF):
        return stage_with_cleanup(build_df, stage_name, partition_by)


@contextmanager
def kept_while_busy(shared: dict) -> Iterator:
    """Yield the object deserialized from a broadcast's ``pickled`` entry and cache it for the worker's next task.

    Workers outlive their job, so the object is evicted and its memory released after an idle timeout.
    """
    if eviction_timer := shared.pop("expiry", None):
        eviction_timer.cancel()
    cached = shared.pop("held", None) or cloudpickle.loads(shared["pickled"])
    yield cached

    def evict() -> None:
        shared.pop("held", None)
        _release_memory()

    shared.update(held=cached, expiry=Timer(_IDLE_SECONDS, evict))
    shared["expiry"].start()


def _release_memory() -> None:
    gc.collect()
    pa.default_memory_pool().release_unused()
    # Only glibc provides malloc_trim, and only glibc needs it to return freed memory to the OS.
    with suppress(OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)
