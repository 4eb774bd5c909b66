"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

SCHEMA = "doc_id long, text string"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_prose(seed, n_words: int) -> str:
    """Generate one line of random sentences. Lines from different seeds share no word 5-grams."""
    rng = random.Random(seed)
    suffixes = ["." if i % 9 == 8 or i == n_words - 1 else "" for i in range(n_words)]
    return " ".join(
        "".join(rng.choices("abcdeéfgh", k=5)) + suffix for suffix in suffixes
    )


def generate_lines(seed, n_lines: int) -> list[str]:
    return [generate_prose(f"{seed}-{i}", 12) for i in range(n_lines)]


def create_documents_df(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_df(spark, SCHEMA, list(enumerate(texts)))


def create_skewed_documents(spark: SparkSession) -> DataFrame:
    """Create 30,000 two-line documents in 30 partitions. Two thirds are identical rows with id 0."""
    doc_id = F.when(F.col("id") % 3 == 1, F.col("id")).otherwise(0)
    unique_text = F.format_string("first line of %d\nsecond line of %d", doc_id, doc_id)
    text = F.when(doc_id > 0, unique_text).otherwise(
        f"{generate_prose('first', 40)}\n{generate_prose('second', 40)}"
    )
    return (
        spark.range(30_000, numPartitions=30)
        .select(doc_id, text, F.lit("web"))
        .toDF("doc_id", "text", "source")
    )


def collect_and_assert_balanced(df: DataFrame) -> list[dict]:
    """Collect rows sorted by id and assert that no partition holds more than 40% of them."""
    rows = collect_sorted_by_id(df.withColumn("task", F.spark_partition_id()))
    assert max(Counter(row["task"] for row in rows).values()) <= 0.4 * len(rows)
    return rows


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return sorted(df.toArrow().to_pylist(), key=lambda row: row["doc_id"])


def load_sample_texts(folder: str) -> dict[int, str]:
    table = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def answer(folder: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB against the documents in ``folder`` and return the rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        return connection.sql(sql).fetchall()
