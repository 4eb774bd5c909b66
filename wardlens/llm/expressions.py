"""Column expressions for working with the words, lines and hashes of a text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def find_matches(text: Column | str, pattern: str) -> Column:
    """Return all regex matches in order, or an empty array for null text."""
    return F.regexp_extract_all(or_empty(text), F.lit(pattern), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null text."""
    return F.size(find_matches(text, WORD)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of once per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns in order, evaluating each only once per row.

    Catalyst inlines a regular column's expression into the filters and lambdas that reference it.
    Wrapping the expression in a generator prevents this.
    """
    for name, column in columns.items():
        df = df.withColumn(name, F.explode(F.array(column)))
    return df


def index_range(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def split_after(items: Column, is_end: Callable[[Column], Column]) -> Column:
    """Split a precomputed array into segments ending at each index where ``is_end`` is true, and at the last index."""

    def build_segments(end_indices: Column) -> Column:
        def slice_segment(end: Column, segment_index: Column) -> Column:
            previous_end = F.coalesce(F.get(end_indices, segment_index - 1), F.lit(-1))
            return F.slice(items, previous_end + 2, end - previous_end)

        return F.transform(end_indices, slice_segment)

    count = F.size(items)
    return let(
        F.filter(index_range(count), lambda i: (i == count - 1) | is_end(i)),
        build_segments,
    )


def merge_spans(spans: Column) -> Column:
    """Sort (``start``, ``end``) spans and merge those that overlap or are adjacent. Spans must not be nested."""

    def merge_sorted(sorted_spans: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return F.coalesce(
                F.get(sorted_spans, left)["end"] < F.get(sorted_spans, right)["start"],
                F.lit(True),
            )

        first_spans = F.filter(sorted_spans, lambda _, i: has_gap(i - 1, i))
        last_spans = F.filter(sorted_spans, lambda _, i: has_gap(i, i + 1))
        return F.zip_with(
            first_spans,
            last_spans,
            lambda first, last: first.withField("end", last["end"]),
        )

    return let(
        F.sort_array(
            F.coalesce(spans, F.array().cast("array<struct<start: long, end: long>>"))
        ),
        merge_sorted,
    )


def uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(hash_value, 12) + 0.5) / float(1 << 52)
