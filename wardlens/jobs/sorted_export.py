"""Export a globally sorted table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.ordering import running_sum, sorted_blocks
from wardlens.session import get_shuffle_partitions
from wardlens.sources.storage import write_table

MEASUREMENT_ORDER = ("subject_id", "hadm_id", "charttime", "row_id")

# Spark pads file numbers to five digits, so beyond this limit file names no longer sort numerically.
MAX_FILES = 100_000


def export_sorted(
    rows: DataFrame,
    output_folder: str,
    name: str,
    order: Sequence[str] = MEASUREMENT_ORDER,
) -> DataFrame:
    """Write all rows sorted ascending, nulls last, so that reading files in name order preserves the sort.

    Returns the written rows with a 1-based ``position`` derived from the file metadata.
    """
    sort_keys = [F.asc_nulls_last(column) for column in order]
    num_files = min(get_shuffle_partitions(rows.sparkSession), MAX_FILES)
    # Use the input partition id as a tiebreaker so heavily duplicated rows can span several files.
    partitioned = rows.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        num_files, *sort_keys, "_origin"
    )
    written = write_table(
        partitioned.drop("_origin").sortWithinPartitions(*sort_keys),
        output_folder,
        name,
    )

    with_metadata = written.select("*", "_metadata.file_name", "_metadata.row_index")
    file_row_counts = sorted_blocks(
        with_metadata.groupBy("file_name").count(), ["file_name"]
    )
    file_offsets = file_row_counts.with_running(
        {"end": running_sum("count")}
    ).rows.select("file_name", (F.col("end") - F.col("count")).alias("rows_before"))
    position = (F.col("rows_before") + F.col("row_index") + 1).alias("position")
    return with_metadata.join(F.broadcast(file_offsets), "file_name").select(
        position, *rows.columns
    )
