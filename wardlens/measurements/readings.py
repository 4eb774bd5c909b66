"""Valid bedside and lab readings, and the items they measure."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.numeric import is_finite
from wardlens.operators.bounded import collect_at_most, create_literal_df
from wardlens.operators.summaries import union_all
from wardlens.sources.schemas import ADMISSION_KEY

TIME_KEY = [*ADMISSION_KEY, "charttime"]
MAX_ITEMS = 100_000
UNLISTED = -1

# A ``(source, itemid)`` pair, where the source is ``chart`` or ``lab``.
Item = tuple[str, int]


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep rows with a non-null admission ID, timestamp and item ID, and a finite value."""
    has_keys = F.isnotnull("hadm_id") & F.isnotnull("charttime") & F.isnotnull("itemid")
    return events.filter(has_keys & is_finite("valuenum"))


def union_event_sources(chartevents: DataFrame, labevents: DataFrame) -> DataFrame:
    """Union both event tables, adding a ``source`` column set to ``chart`` or ``lab``."""
    return union_all(
        events.select(*TIME_KEY, F.lit(source).alias("source"), "itemid", "valuenum")
        for source, events in {"chart": chartevents, "lab": labevents}.items()
    )


@dataclass(frozen=True)
class Readings:
    """Combined chart and lab readings. An ``itemid`` found in both sources counts as two distinct items.

    Passing ``listed`` fixes the feature layout regardless of the data and avoids a scan to discover items.
    """

    chartevents: DataFrame
    labevents: DataFrame
    listed: Sequence[Item] | None = None

    @cached_property
    def rows(self) -> DataFrame:
        """All valid readings, including duplicates."""
        return filter_valid_events(
            union_event_sources(self.chartevents, self.labevents)
        )

    @cached_property
    def items(self) -> list[Item]:
        """Items in feature order: ``listed`` deduplicated in order if given, else chart then lab items by ID."""
        if self.listed is not None:
            return list(dict.fromkeys(self.listed))
        items_df = self.rows.select("source", "itemid").distinct()
        return sorted(
            map(
                tuple, collect_at_most(items_df, MAX_ITEMS, "items to lay side by side")
            )
        )

    @property
    def item_names(self) -> list[str]:
        """Item names such as ``chart_211``, in feature order."""
        return [f"{source}_{itemid}" for source, itemid in self.items]

    @cached_property
    def slotted(self) -> DataFrame:
        """Readings with each item replaced by its feature index, ``slot``, or ``UNLISTED`` if it has none."""
        slot_rows = [
            {"source": source, "itemid": itemid, "slot": slot}
            for slot, (source, itemid) in enumerate(self.items)
        ]
        lookup_df = create_literal_df(
            self.rows.sparkSession, slot_rows, "source string, itemid bigint, slot int"
        )
        joined_df = self.rows.join(F.broadcast(lookup_df), ["source", "itemid"], "left")
        return joined_df.drop("source", "itemid").fillna({"slot": UNLISTED})

    def by_time(self, df: DataFrame) -> DataFrame:
        """Repartition a DataFrame derived from these readings by admission and timestamp."""
        return df.repartition(*TIME_KEY)


def get_dictionary_items(d_codes: DataFrame) -> list[Item]:
    """Return the chart and lab items in the code dictionary, ordered by ``entry_id``."""
    entries_df = d_codes.filter(
        F.col("kind").isin("chart", "lab") & F.isnotnull("itemid")
    )
    rows = collect_at_most(
        entries_df.select("entry_id", "kind", "itemid"),
        MAX_ITEMS,
        "items to lay side by side",
    )
    return [(kind, itemid) for _, kind, itemid in sorted(rows)]


def approx_item_quartiles(
    chartevents: DataFrame, labevents: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate the quartiles of each item's finite values, with relative rank error at most ``1 / accuracy``."""
    valid_df = union_event_sources(chartevents, labevents).filter(
        F.isnotnull("itemid") & is_finite("valuenum")
    )
    quartiles = F.percentile_approx("valuenum", [0.25, 0.5, 0.75], accuracy)
    return valid_df.groupBy("source", "itemid").agg(
        F.count("*").alias("readings"),
        *(
            quartiles[index].alias(name)
            for index, name in enumerate(["q1", "median", "q3"])
        ),
    )
