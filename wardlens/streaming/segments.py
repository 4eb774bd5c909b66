"""Store a stream's output table as a segment log, so that write cost scales with batch size.

Running aggregates are stored in the table itself, so a stream needs no executor state or watermark and
accepts arbitrarily late rows. Each batch commits one segment containing its changes, and segments are merged
on read. Compaction is tiered: every ``fan_in``-th batch merges the segments since the last compaction into its
own, every ``fan_in``-th compaction does the same one level up, and so on. After n batches there are log(n)
levels, a reader opens fewer than ``fan_in`` segments per level, and a row has been rewritten once per level.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.bounded import create_literal_df
from wardlens.operators.summaries import union_all
from wardlens.sources.storage import is_write_complete, glob_paths, write_table


@dataclass(frozen=True)
class SegmentLog:
    """A log-structured table in ``folder``. ``combine`` merges rows from any number of segments into one per key."""

    spark: SparkSession
    folder: str
    schema: str
    combine: Callable[[DataFrame], DataFrame] | None = None
    partition_by: Sequence[str] = ()
    fan_in: int = 8

    def append(self, changes: DataFrame, batch_id: int, is_even: bool = False) -> None:
        """Commit a batch atomically. Replaying a committed batch after a restart is a no-op.

        Set ``is_even`` to skip rebalancing when an upstream shuffle has already distributed the rows evenly.
        """
        if is_write_complete(self.spark, self._path(batch_id)):
            return
        ids_to_compact = [
            segment_id
            for segment_id in self._live(batch_id - 1)
            if segment_id > batch_id - self._span(batch_id)
        ]
        rows = self._combined([changes, *map(self._segment, ids_to_compact)])
        balanced = rows if is_even else rows.hint("rebalance", *self.partition_by)
        write_table(balanced, self.folder, f"batch={batch_id}", self.partition_by)

    def read(self, through: int | None = None) -> DataFrame:
        """Read the table as of batch ``through`` (inclusive), defaulting to the last committed batch."""
        live_ids = self._live(self._last_committed() if through is None else through)
        return (
            self._combined(list(map(self._segment, live_ids)))
            if live_ids
            else create_literal_df(self.spark, [], self.schema)
        )

    def superseded(self) -> list[str]:
        """Return the paths of segments compacted into later ones, for a retention job to delete.

        Segments needed to replay the last batch are excluded.
        """
        previous_batch_id = self._last_committed() - 1
        required_ids = self._live(previous_batch_id)
        return [
            self._path(batch_id)
            for batch_id in self._written()
            if batch_id < previous_batch_id and batch_id not in required_ids
        ]

    def _path(self, batch_id: int | str) -> str:
        return f"{self.folder}/batch={batch_id}"

    def _span(self, batch_id: int) -> int:
        """Return the number of batches covered by this batch's segment, up to and including ``batch_id``."""
        span = 1
        while (batch_id + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        return span

    def _live(self, through: int) -> list[int]:
        return (
            [through, *self._live(through - self._span(through))]
            if through >= 0
            else []
        )

    def _written(self) -> list[int]:
        return sorted(
            int(path.rpartition("=")[2])
            for path in glob_paths(self.spark, self._path("*"))
        )

    def _last_committed(self) -> int:
        return next(
            (
                batch_id
                for batch_id in reversed(self._written())
                if is_write_complete(self.spark, self._path(batch_id))
            ),
            -1,
        )

    def _segment(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._path(batch_id))

    def _combined(self, segments: list[DataFrame]) -> DataFrame:
        rows = union_all(segments)
        return self.combine(rows) if self.combine and len(segments) > 1 else rows
