"""Column expressions that build arrays."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.numeric import as_column


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array as a single expression; ``lit`` would create one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def alias_with_element_names(
    values: Column, name: str, element_names: Sequence[str]
) -> Column:
    """Alias an array column and store its element names under the ``names`` metadata key."""
    return values.alias(name, metadata={"names": list(element_names)})


def one_hot_encode(value: Column | str, levels: Sequence[str]) -> Column:
    """One-hot encode a value over ``levels``. Unseen and null values encode as all zeros."""
    position = F.array_position(array_literal(levels, "string"), as_column(value)).cast(
        "int"
    )
    zero = F.lit(0.0)
    encoded = F.array_insert(
        F.array_repeat(zero, len(levels) - 1), position, F.lit(1.0)
    )
    return F.when(position > 0, encoded).otherwise(F.array_repeat(zero, len(levels)))


def densify(
    entries: str, slots: int, width: int = 1, gap: float | None = 0.0
) -> Column:
    """Convert sparse entries to a flat, dense array of ``slots * width`` values in linear time.

    ``entries`` names an array column of ``(slot, values)`` structs sorted by slot, each with
    ``width`` values. Slots without an entry are filled with ``gap``.
    """

    def build_padding(num_slots: Column) -> Column:
        return F.array_repeat(F.lit(gap).cast("double"), num_slots * width)

    def left_pad_entry(entry: Column, index: Column) -> Column:
        previous_slot = F.coalesce(F.get(entries, index - 1)["slot"], F.lit(-1))
        return F.concat(
            build_padding(entry["slot"] - previous_slot - 1), entry["values"]
        )

    trailing_padding = build_padding(
        slots - 1 - F.coalesce(F.try_element_at(entries, F.lit(-1))["slot"], F.lit(-1))
    )
    return F.concat(F.flatten(F.transform(entries, left_pad_entry)), trailing_padding)
