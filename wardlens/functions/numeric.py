"""Numeric column expressions. NaN and infinite values are always treated as missing."""

import math
from collections.abc import Mapping, Sequence
from itertools import chain, pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null when the denominator is zero."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def format_one_decimal(value: Column | str) -> Column:
    """Format a number to one decimal place, rounding half up and avoiding scientific notation."""
    return F.when(is_finite(value), F.format_string("%.1f", F.round(value, 1)))


def format_percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Format the ratio of two counts as a percentage string such as ``7.0%``.

    Decimal arithmetic represents halfway values exactly, so they always round up.
    """
    percent = (
        as_column(numerator).cast("decimal(19,0)")
        * 100
        / as_column(denominator).cast("decimal(19,0)")
    )
    return F.concat(F.round(percent, 1).cast("string"), F.lit("%"))


def bin_values(
    value: Column | str, edges: Sequence[float], labels: Sequence[str] | None = None
) -> Column:
    """Return the label of the ``[low, high)`` bin containing the value, or null if it is outside all bins."""
    value = as_column(value)
    bins = list(pairwise(edges))
    labels = labels or [f"{low}-{high}" for low, high in bins]
    return F.coalesce(
        *(
            F.when((value >= low) & (value < high), label)
            for (low, high), label in zip(bins, labels, strict=True)
        )
    )


def recode(
    value: Column | str, mapping: Mapping, default: object = None, strict: bool = False
) -> Column:
    """Replace values using ``mapping``, preserving nulls.

    Unmapped values fall back to ``default``, which may be the column itself, or fail the job if
    ``strict`` is set.
    """
    value = as_column(value)
    lookup_map = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    if strict:
        default = F.raise_error(
            F.concat(F.lit("Unlisted value: "), value.cast("string"))
        )
    return F.when(
        value.isNotNull(),
        F.coalesce(F.try_element_at(lookup_map, value), F.lit(default)),
    )
