"""Mix sources to target weights using systematic sampling (Madow, 1949)."""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.expressions import uniform, with_computed_columns, word_count
from wardlens.llm.frames import PassthroughFrame
from wardlens.llm.prefix_sums import bucketize_uniform, with_prefix_sum
from wardlens.operators.bounded import collect_at_most, create_literal_df
from wardlens.sources.storage import stage

MAX_SOURCES = 100_000
SIZE_CLASSES_PER_DOUBLING = 256

# Decimals keep sums of expected copies exact, so that adjacent tasks agree on every boundary.
_COPIES_TYPE = "decimal(30,15)"

Source = str | None
Weights = Mapping[Source, float]


def cyclic_weights(*pattern: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that assigns weights to the sources, in name order, by cycling through ``pattern``."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def compute_source_targets(
    sizes: Mapping[Source, int], weights: Weights, volume: float, max_epochs: float
) -> dict[Source, float]:
    """Allocate ``volume`` times the total size by weight, capping each source at ``max_epochs`` times its size.

    Any excess over a source's cap is redistributed among the others. A source without a weight gets a target of 0.
    """
    if min(volume, max_epochs, *weights.values()) < 0:
        raise ValueError(
            "Weights, the volume and the number of epochs cannot be negative."
        )
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_words = Fraction(volume) * sum(sizes.values())
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        target = min(
            remaining_words * active_weights[source] / remaining_weight,
            Fraction(max_epochs) * sizes[source],
        )
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - active_weights[source]
        targets[source] = float(target)
    return targets


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document so that every ``source`` meets its target word count.

    Adds ``size`` (words), ``source_size``, ``target`` (see ``compute_source_targets``) and ``copies``.
    ``weights`` may be a callable, which receives the sources in code point order with null last.

    A document's expected copy count is its source's target divided by the source's size. These counts
    are accumulated per source from a random offset, and a document is sampled once for each integer that
    it makes the running total cross. Documents are ordered by size, so a source misses its target by at
    most about the size of its longest document. The result is deterministic given the rows and the seed.

    Null is treated as a separate source, a null or empty text has size 0, and a source with no words
    gets no copies. Every row is treated as a document, even with a null or duplicate id; copies are
    assigned in arbitrary order among rows with the same id, text and source. Empty input produces empty
    output. Raises an error if there are more than ``MAX_SOURCES`` sources.
    """
    passthrough = PassthroughFrame(docs, "doc_id", "text", "source")
    rows = with_computed_columns(passthrough.rows, size=word_count("text")).withColumns(
        {
            "stratum": F.col("source").cast("string"),
            "size_class": F.floor(
                F.log2(F.col("size") + 1) * SIZE_CLASSES_PER_DOUBLING
            ),
            "draw": uniform(F.xxhash64(F.lit(seed), "doc_id", "text")),
        }
    )
    rows = rows.withColumn(
        "draw_range", bucketize_uniform(docs.sparkSession, F.col("draw"))
    )
    bucket_keys = ["stratum", "size_class", "draw_range"]
    counts = rows.groupBy(*bucket_keys).agg(
        F.count("*").alias("rows"), F.sum("size").alias("words")
    )
    bucket_stats = stage(counts, "mix-ranges")

    rates = F.broadcast(
        _compute_sampling_rates(bucket_stats, weights, volume, max_epochs)
    )

    def join_rates(df: DataFrame) -> DataFrame:
        return df.join(rates, F.col("stratum").eqNullSafe(F.col("rated")))

    bucket_copies = F.col("expected").cast("decimal(22,15)") * F.col("rows").cast(
        "decimal(15,0)"
    )
    bucket_totals = join_rates(bucket_stats).select(
        *bucket_keys, "rows", bucket_copies.cast(_COPIES_TYPE).alias("expected")
    )
    prefix_sums = with_prefix_sum(
        join_rates(rows),
        "expected",
        bucket_keys,
        ["draw", "doc_id"],
        "before",
        bucket_totals,
    )

    start = F.col("before") + uniform(F.xxhash64(F.lit(seed), "stratum")).cast(
        _COPIES_TYPE
    )
    copies = (F.floor(start + F.col("expected")) - F.floor(start)).cast("int")
    return passthrough.restore(
        prefix_sums.withColumn("copies", copies),
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Build the mixed dataset by emitting each row, unchanged, as many times as ``plan_mix`` specifies."""
    passthrough = PassthroughFrame(docs, "doc_id", "text", "source")
    plan = plan_mix(passthrough.rows, weights, volume, max_epochs, seed)
    return passthrough.restore(
        plan.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    )


def _compute_sampling_rates(
    bucket_stats: DataFrame,
    weights: Weights | Callable,
    volume: float,
    max_epochs: float,
) -> DataFrame:
    """Return one row per source with its size, target and expected copies per document."""
    sizes = dict(
        collect_at_most(
            bucket_stats.groupBy("stratum").agg(F.sum("words")), MAX_SOURCES, "sources"
        )
    )
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_source_targets(
        sizes, weights(sources) if callable(weights) else weights, volume, max_epochs
    )
    rows = [
        {"rated": source, "source_size": sizes[source], "target": targets[source]}
        for source in sources
    ]
    rates = create_literal_df(
        bucket_stats.sparkSession, rows, "rated string, source_size long, target double"
    )
    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
    return rates.withColumn("expected", expected_copies.cast(_COPIES_TYPE))
