"""Streaming sentiment scores and mention counts for clinical notes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlens.notes.signals import compute_note_signals
from wardlens.streaming.runner import Destination
from wardlens.streaming.segments import SegmentLog

SIGNALS_SCHEMA = """
    note_id bigint, subject_id bigint, hadm_id bigint, sentiment_score double, sentiment string,
    hypotension_mentions int
"""


def get_signals_log(spark: SparkSession, destination: Destination) -> SegmentLog:
    """Return the segment log written by ``start_note_signals_stream``."""
    return SegmentLog(spark, destination.table, SIGNALS_SCHEMA)


def start_note_signals_stream(
    notes: DataFrame, lexicon: DataFrame, destination: Destination
) -> StreamingQuery:
    """Start a stream that scores each micro-batch of notes and appends the results to the output table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        get_signals_log(batch_df.sparkSession, destination).append(
            compute_note_signals(batch_df, lexicon), batch_id
        )

    return destination.for_each_batch(notes, process_batch)


def read_note_signals(spark: SparkSession, destination: Destination) -> DataFrame:
    """Read the output table of ``start_note_signals_stream``."""
    return get_signals_log(spark, destination).read()
