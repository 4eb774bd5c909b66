"""Helpers for passing input rows and columns through an operator."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wardlens.sources.storage import stage


class PassthroughFrame:
    """A DataFrame wrapper that temporarily aliases every column except ``used_cols`` to avoid name collisions."""

    def __init__(self, df: DataFrame, *used_cols: str):
        self._names = {}
        for index, name in enumerate(df.columns):
            is_used = name in used_cols and name not in self._names
            self._names[name if is_used else f"_carried_{index}"] = name
        self.rows = df.toDF(*self._names)

    def restore(self, df: DataFrame, *result_cols: str) -> DataFrame:
        """Restore the original column names and append ``result_cols``, which replace input columns of the same name."""
        original_cols = (
            F.col(alias).alias(name)
            for alias, name in self._names.items()
            if name.lower() not in result_cols
        )
        return df.select(*original_cols, *result_cols)


def with_ordinal(rows: DataFrame) -> DataFrame:
    """Add ``ordinal``, a unique row ID that is stable across reads.

    Ordinals are ordered by ``doc_id`` (nulls last), with ties broken by the SHA-256 of the text. Unique, non-null
    integer IDs are used directly; otherwise the rows are sorted and staged once.
    """
    if isinstance(rows.schema["doc_id"].dataType, IntegralType):
        duplicate_or_null_ids = (
            rows.groupBy("doc_id")
            .count()
            .filter((F.col("count") > 1) | F.isnull("doc_id"))
        )
        if duplicate_or_null_ids.isEmpty():
            return rows.withColumn("ordinal", F.col("doc_id").cast("long"))
    # Include the input partition ID in the sort key so that large groups of identical rows can span partitions.
    sort_keys = [
        F.asc_nulls_last("doc_id"),
        F.sha2(F.col("text").cast("binary"), 256),
        "ordinal",
    ]
    partitioned = rows.withColumn("ordinal", F.spark_partition_id()).repartitionByRange(
        *sort_keys
    )
    return stage(
        partitioned.sortWithinPartitions(*sort_keys).withColumn(
            "ordinal", F.monotonically_increasing_id()
        ),
        "numbered",
    )
