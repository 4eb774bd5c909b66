"""Helpers for moving small datasets, such as model parameters, between Spark and the driver."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class TooManyRowsError(ValueError):
    """Raised when a result that must be small, such as a list of feature columns, exceeds its limit."""


def collect_at_most(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising an error rather than truncating if there are more than ``limit``."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise TooManyRowsError(f"More than {limit:,} {description}.")
    return rows


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan, so reading it starts no Python task."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )
