"""Store results and intermediate data on any file system that Spark can access."""

import re
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from threading import get_ident
from urllib.parse import quote, urlparse

from pyspark.sql import DataFrame, SparkSession

from wardlens.session import run_concurrently

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"

# Entries that Spark writes to a table folder: data files, partitions, markers and checksums.
_TABLE_ENTRY_PATTERN = r"part-.*|\w+=.*|_.*|\..*\.crc|\.spark-staging-.*"

# Override the cluster defaults, because resuming a job depends on both options.
_FULL_OVERWRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}

# Paths staged during each thread's innermost active ``stage_with_cleanup`` call.
_staged_paths_by_thread: dict[int, list[str]] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder for intermediate data, which survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only a local session falls back
    to a temporary folder.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wardlens-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder, truncating its lineage."""
    sc = frame.sparkSession.sparkContext
    folder = get_shared_folder(frame.sparkSession)
    checkpoint_dir = sc.getCheckpointDir()
    if checkpoint_dir is None or urlparse(folder).path not in checkpoint_dir:
        sc.setCheckpointDir(folder)
    return frame.checkpoint()


def stage(
    frame: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the DataFrame to a new staging table in the shared folder and read it back.

    Like a checkpoint, this survives executor loss. It also supports column pruning and has accurate size statistics.
    The table is deleted when the application exits, or earlier if created inside ``stage_with_cleanup``.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, purpose)
    frame.write.parquet(path, mode="errorifexists", partitionBy=list(partition_by))
    _track_staged_path(spark, path)
    return spark.read.schema(frame.schema).parquet(path)


def stage_bucketed(frame: DataFrame, purpose: str, buckets: int, key: str) -> DataFrame:
    """Stage the DataFrame bucketed by ``key``, so that joins with identically partitioned data need no shuffle."""
    spark = frame.sparkSession
    path = qualify_path(spark, new_scratch_path(spark, purpose))
    name = f"staged_{uuid.uuid4().hex}"
    frame.repartition(buckets, key).write.bucketBy(buckets, key).saveAsTable(
        name, format="parquet", path=path
    )
    _track_staged_path(spark, path)
    # Bucketing metadata requires a catalog entry, but only once. The table is external, so dropping it keeps the files.
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def _track_staged_path(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    _staged_paths_by_thread.get(get_ident(), []).append(path)


def stage_with_cleanup(
    build_fn: Callable[[], DataFrame], purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Stage the result of ``build_fn``, then delete the intermediate tables staged while building it."""
    staged_paths = []
    outer_paths = _staged_paths_by_thread.get(get_ident(), [])
    _staged_paths_by_thread[get_ident()] = staged_paths
    try:
        frame = build_fn()
    finally:
        _staged_paths_by_thread[get_ident()] = outer_paths
    result = stage(frame, purpose, partition_by)
    for path in staged_paths:
        file_system, hadoop_path = _get_filesystem_and_path(frame.sparkSession, path)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)
    return result


def build_partition_path(parent: str, key: str, value: str) -> str:
    """Return ``parent/key=value``, URL-encoding the value to prevent path traversal."""
    return f"{parent}/{key}={quote(value, safe='')}"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as required by the catalog."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def is_write_complete(spark: SparkSession, table: str) -> bool:
    """Return whether the table has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{table}/{SUCCESS_MARKER}")


def validate_overwrite_path(
    spark: SparkSession, folder: str, name: str, own_entries: str = _TABLE_ENTRY_PATTERN
) -> str:
    """Return the output path for ``name``, raising if it contains anything other than previous output."""
    path = f"{folder}/{name}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    for entry in (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    ):
        if not re.fullmatch(own_entries, entry.getPath().getName()):
            raise FileExistsError(
                f"{entry.getPath()} is not a stored result and will not be replaced."
            )
    return path


def write_table(
    frame: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the DataFrame as the Parquet table ``name`` in ``folder`` and read it back.

    An existing table of that name is overwritten; nothing else in the folder is modified.
    """
    path = validate_overwrite_path(frame.sparkSession, folder, name)
    writer = frame.write.options(**_FULL_OVERWRITE_OPTIONS)
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_tables(
    frames: Mapping[str, DataFrame], folder: str, suffix: str = ""
) -> dict[str, DataFrame]:
    """Write several named DataFrames using ``write_table``, with bounded concurrency."""

    def write(name: str) -> tuple[str, DataFrame]:
        return name, write_table(frames[name], folder, name + suffix)

    return dict(
        run_concurrently(next(iter(frames.values())).sparkSession, write, frames)
    )


def write_json_records(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Write each row as a JSON object, including null fields, and read the records back."""
    path = validate_overwrite_path(frame.sparkSession, folder, name)
    frame.write.json(path, mode="overwrite", ignoreNullFields=False)
    return frame.sparkSession.read.schema(frame.schema).json(path)
