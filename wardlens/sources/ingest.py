"""Ingest the hospital's CSV exports into a folder of typed Parquet tables."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.bounded import create_literal_df
from wardlens.operators.summaries import union_all
from wardlens.session import cached, run_concurrently
from wardlens.sources.csv_files import RAW_RECORD, infer_column_types, read_csv
from wardlens.sources.hospital import MissingInputError
from wardlens.sources.schemas import DICTIONARY_SCHEMAS, SCHEMAS
from wardlens.sources.storage import exists, materialize, write_table

RECORD_TABLES = tuple(name for name in SCHEMAS if name not in ("noteevents", "lexicon"))


class LoadResult(NamedTuple):
    """Result of loading one export: the stored table and the raw text of its rejected records."""

    table: DataFrame
    rejected: DataFrame


def find_export(spark: SparkSession, folder: str, table_name: str) -> str:
    """Return a table's export path: a ``.csv`` or ``.csv.gz`` file, or a folder, with a lowercase or uppercase name."""
    for stem in (table_name, table_name.upper()):
        for suffix in (".csv", ".csv.gz", ""):
            if exists(spark, path := f"{folder}/{stem}{suffix}"):
                return path
    raise MissingInputError(f"No export of {table_name} in {folder}")


def ingest_exports(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    tables: Sequence[str] = RECORD_TABLES,
    multi_line: bool | None = None,
) -> dict[str, LoadResult]:
    """Write each export to ``<table>.parquet`` and quarantine its malformed records under ``rejected``.

    All files and headers are validated before the first write. Previous loads are overwritten.
    """

    def read_export(table_name: str) -> tuple[str, DataFrame]:
        path = find_export(spark, input_folder, table_name)
        return table_name, read_csv(spark, path, SCHEMAS[table_name], multi_line)

    exports = dict(run_concurrently(spark, read_export, tables))
    loads = run_concurrently(
        spark,
        lambda table_name: _write_valid_and_rejected(
            exports[table_name], output_folder, table_name
        ),
        tables,
    )
    return dict(zip(tables, loads))


def ingest_dictionaries(
    spark: SparkSession, paths_by_kind: Mapping[str, str], output_folder: str
) -> LoadResult:
    """Union the dictionary exports, keyed by kind, into the ``d_codes`` table.

    All files and headers are validated before the first write. Any previous load is overwritten.
    """
    if unknown_kinds := sorted(paths_by_kind.keys() - DICTIONARY_SCHEMAS.keys()):
        raise ValueError(
            f"There is no dictionary of the kind {', '.join(unknown_kinds)}."
        )

    def read_dictionary(kind: str) -> DataFrame:
        if not exists(spark, paths_by_kind[kind]):
            raise MissingInputError(
                f"No export of the {kind} dictionary at {paths_by_kind[kind]}"
            )
        entries = read_csv(
            spark, paths_by_kind[kind], DICTIONARY_SCHEMAS[kind]
        ).withColumn("kind", F.lit(kind))
        return entries.withColumnsRenamed(
            {"short_title": "label", "long_title": "description"}
        )

    all_entries = union_all(
        [
            create_literal_df(spark, [], SCHEMAS["d_codes"]),
            *run_concurrently(spark, read_dictionary, paths_by_kind),
        ]
    )
    return _write_valid_and_rejected(
        materialize(
            all_entries.withColumn("entry_id", F.monotonically_increasing_id())
        ),
        output_folder,
        "d_codes",
    )


def _write_valid_and_rejected(
    records: DataFrame, folder: str, table_name: str
) -> LoadResult:
    # Cache to parse once for both writes; partitions lost with an executor are simply recomputed.
    with cached(records):
        valid_records = records.filter(F.isnull(RAW_RECORD)).drop(RAW_RECORD)
        return LoadResult(
            write_table(valid_records, folder, f"{table_name}.parquet"),
            write_table(
                records.select(RAW_RECORD).dropna(), f"{folder}/rejected", table_name
            ),
        )


def summarize_loads(loads: Mapping[str, LoadResult]) -> DataFrame:
    """Count the loaded rows, rejected records and null cells for each table."""

    def summarize_load(table_name: str, load: LoadResult) -> DataFrame:
        return load.table.agg(
            F.count("*").alias("rows_loaded"),
            sum(F.count_if(F.isnull(column)) for column in load.table.columns).alias(
                "null_cells"
            ),
        ).select(
            F.lit(table_name).alias("table_name"),
            "rows_loaded",
            load.rejected.agg(F.count("*")).scalar().alias("rows_rejected"),
            "null_cells",
        )

    return union_all(
        summarize_load(table_name, load) for table_name, load in loads.items()
    )


def infer_export_types(
    spark: SparkSession,
    input_folder: str,
    tables: Sequence[str],
    multi_line: bool | None = None,
) -> DataFrame:
    """Report the inferred column types of exports that have no declared schema."""

    def infer_table_types(table_name: str) -> DataFrame:
        untyped_records = read_csv(
            spark, find_export(spark, input_folder, table_name), multi_line=multi_line
        )
        return infer_column_types(untyped_records.drop(RAW_RECORD)).select(
            F.lit(table_name).alias("table_name"), "*"
        )

    return union_all(run_concurrently(spark, infer_table_types, tables))
