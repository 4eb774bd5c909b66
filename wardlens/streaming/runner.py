"""Read incoming files as a stream and process each micro-batch with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlens.sources.schemas import SCHEMAS


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``<folder>/<table_name>`` using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{table_name}")


@dataclass(frozen=True)
class Destination:
    """A dedicated folder for a stream's output table and checkpoint.

    With a trigger ``interval`` such as ``1 minute``, the stream runs indefinitely. Without one, it processes
    the available files and stops. Restarting with the same folder resumes from the checkpoint.
    """

    folder: str
    interval: str | None = None

    @property
    def table(self) -> str:
        """The path of the output table."""
        return f"{self.folder}/table"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer configured with this destination's checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return writer.trigger(**trigger)

    def for_each_batch(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start the stream. ``process_batch`` must be idempotent, as a batch may be replayed after a restart."""
        return self.writer(stream).foreachBatch(process_batch).start()
