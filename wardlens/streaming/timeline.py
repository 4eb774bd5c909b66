"""An append-only patient timeline built from streams of admission, ICU and procedure records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlens.operators.bounded import create_literal_df
from wardlens.reports.overview import build_event_timeline
from wardlens.sources.storage import exists
from wardlens.streaming.runner import Destination

TIMELINE_SCHEMA = (
    "subject_id bigint, hadm_id bigint, event_type string, event_time timestamp_ntz"
)


def start_event_timeline_stream(
    admissions: DataFrame,
    icustays: DataFrame,
    procedureevents: DataFrame,
    destination: Destination,
) -> StreamingQuery:
    """Start a stream that appends events from all three inputs. The file sink's log ensures exactly-once output."""
    events = build_event_timeline(admissions, icustays, procedureevents)
    return destination.writer(events).start(destination.table, format="parquet")


def read_event_timeline(spark: SparkSession, destination: Destination) -> DataFrame:
    """Read the output table of ``start_event_timeline_stream``."""
    if not exists(spark, destination.table):
        return create_literal_df(spark, [], TIMELINE_SCHEMA)
    return spark.read.schema(TIMELINE_SCHEMA).parquet(destination.table)
