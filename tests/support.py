"""Shared test helpers."""

import inspect
import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from types import ModuleType

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlens.operators.bounded import create_literal_df
from wardlens.sources.schemas import SCHEMAS

START = datetime(2201, 1, 1)

# Exercise large-data code paths on small inputs by disabling partition coalescing and automatic broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def at(hours: float) -> datetime:
    """Return the timestamp the given number of hours after ``START``."""
    return START + timedelta(hours=hours)


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    column_names = StructType.fromDDL(schema).names
    return create_literal_df(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def table(spark: SparkSession, name: str, columns: str, rows) -> DataFrame:
    """Create a hospital table DataFrame with the given columns populated and all others null."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return create_literal_df(spark, records, SCHEMAS[name])


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_query_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a query module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: function
        for name, function in functions
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_duckdb(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the hospital Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the DuckDB query result."""
    expected = run_duckdb(folder, sql)
    empty_df = df.sparkSession.createDataFrame(expected.schema.empty_table())
    assert df.dtypes == [
        (name, _normalize_timestamp_type(dtype)) for name, dtype in empty_df.dtypes
    ]
    assert_rows(df, expected.to_pylist())


def _normalize_timestamp_type(dtype: str) -> str:
    return "timestamp_ntz" if dtype == "timestamp" else dtype


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, recursively converting arrays and structs to tuples."""
    return [_plain(row) for row in df.toArrow().to_pylist()]


def assert_rows(df: DataFrame, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match ``expected``, ignoring order and comparing floats within ``tolerance``."""
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(map(_plain, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {actual_rows[:10]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"


def _plain(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_plain, value)) if isinstance(value, (list, tuple)) else value


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with exact values first, so floating-point error cannot reorder distinct rows."""
    exact = [repr(value) for value in row if not isinstance(value, (float, tuple))]
    inexact = [
        f"{value + 0.0:.6f}" if isinstance(value, float) else repr(value)
        for value in row
    ]
    return exact, inexact


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        pairs = zip(actual, expected, strict=False)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
