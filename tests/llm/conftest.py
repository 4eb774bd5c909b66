"""Fixtures for the edge-case documents that every operator must handle."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_lines, generate_prose
from tests.support import create_df

# Column names that collide with the operators' internal or output columns, or that need escaping.
CONFLICTING_COLUMNS = """
    size copies draw expected shard slot block words lines chunks kept clean_text tree secrets digest
    class_id rows bin offset _carried_0 _carried_5 N_WORDS a.b a`b
""".split()


@pytest.fixture(scope="session")
def odd_rows():
    """Return rows covering nulls in every column, empty and very long texts, a duplicate row and a duplicate id."""
    duplicate_row = (5, "\n".join(generate_lines("repeated", 6)), "b")
    return [
        (0, None, "a"),
        (1, "", None),
        (2, " \t\n\n\r ", "a"),
        (3, "\n".join(generate_lines("long", 5_000)), "a"),
        (4, "x" * 200_000, "b"),
        duplicate_row,
        duplicate_row,
        (6, generate_prose("one", 40), "a"),
        (6, generate_prose("other", 40), "a"),
        (None, generate_prose("unnamed", 40) + " 🙂.", None),
        (None, None, None),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    docs = create_df(spark, "doc_id long, text string, source string", odd_rows)
    extra_columns = [F.lit("own").alias(name) for name in CONFLICTING_COLUMNS]
    return docs.select(
        "*", F.create_map(F.lit("key"), F.lit(1)).alias("tags"), *extra_columns
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
