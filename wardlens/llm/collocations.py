"""Collocation mining: find phrases whose words co-occur far more often than expected by chance.

1. Scan the texts once to build weighted de Bruijn graphs, and stage them with their unary paths compacted.
2. Merge the edges in range partitions of similar size, and derive all shorter n-gram counts from the edge flow.
   The edges of a very frequent word or phrase span many ranges, so only their partial sums are combined.
3. Score the frequent phrases with self-joins, since every subphrase of a frequent phrase is also frequent.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.frames import PassthroughFrame
from wardlens.llm.ranges import RangePartitioner, apply_in_ranges
from wardlens.llm.thrift import materialize
from wardlens.llm.word_graph import (
    PHRASE_COUNT_SCHEMA,
    GRAPH_SCHEMA,
    Edges,
    build_graphs,
)
from wardlens.operators.joins import lookup_join, with_accurate_size_stats
from wardlens.session import get_shuffle_partitions
from wardlens.sources.storage import stage

UNKNOWN_LANGUAGE = "und"
EDGE_RANGES = RangePartitioner(records=500_000)


def count_phrases(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    partitioner: RangePartitioner = EDGE_RANGES,
) -> DataFrame:
    """Count the phrases of up to ``max_words`` words that occur at least ``min_count`` times per ``lang``.

    Returns ``lang``, ``phrase`` (space-separated), its ``length`` in words and its exact ``count``, including
    overlapping occurrences. The empty phrase holds the total word count. ASCII letters are lowercased, words are
    split on spaces and tabs, and no phrase crosses a line break or any of ``.,;:!?``. ``partitioner`` affects
    performance only, never the result.

    Null text is treated as empty and a null language as ``und``. Texts are never truncated, and duplicate rows
    are counted. IDs and other columns are ignored. Empty input produces empty output.
    """
    if max_words < 2:
        raise ValueError("An edge has two words or more.")
    # Prefix and hex-encode the language so it is always a single token, even if it is empty or contains spaces.
    label = F.concat(
        F.lit("#"),
        F.hex(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))),
    )
    lang = F.unhex(F.substr("label", F.lit(2))).cast("string").alias("lang")
    texts = PassthroughFrame(docs, "lang", "text").rows.select(
        label.alias("label"), F.col("text").cast("string")
    )

    def compute_counts() -> DataFrame:
        graphs = stage(
            texts.mapInArrow(partial(build_graphs, order=max_words), GRAPH_SCHEMA),
            "word-graphs",
        )
        load = partial(Edges.load, max_words)
        finalize = partial(Edges.flows, min_count=min_count)
        partial_counts = apply_in_ranges(
            graphs, load, Edges.merge, finalize, PHRASE_COUNT_SCHEMA, partitioner
        )
        phrase_counts = partial_counts.groupBy(lang, "phrase", "length").agg(
            F.sum("count").alias("count")
        )
        return phrase_counts.filter(F.col("count") >= min_count)

    return materialize(docs.sparkSession, compute_counts, "phrase-counts")


def score_collocations(counts: DataFrame, subsumption_percent: int = 100) -> DataFrame:
    """Score the phrases of two or more words in the output of ``count_phrases``.

    A phrase's ``score`` is the minimum of ``floor(1000 * a * n / (l * r))`` over its split points, in exact
    arithmetic, where ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts, and
    ``n`` is the language's total word count. Ties go to the first split point. A phrase is dropped if a longer
    phrase containing it has at least ``subsumption_percent`` of its count, even if that phrase is also dropped.
    """
    words = F.split("phrase", " ")
    length = F.col("length")
    split_pos = F.col("cut")

    def subphrase(start: Column | int, size: Column) -> Column:
        return F.array_join(F.slice(words, start, size), " ")

    # Counts never increase as a phrase grows, so the subsumption check only needs phrases one word longer.
    subphrases = F.explode(
        F.array(subphrase(1, length - 1), subphrase(2, length - 1))
    ).alias("inner")
    extensions = (
        counts.filter(length > 2)
        .select("lang", subphrases, "count")
        .groupBy("lang", F.col("inner").alias("phrase"))
    )
    candidates = (
        counts.filter(length > 1)
        .withColumnRenamed("count", "a")
        .join(
            extensions.agg(F.max("count").alias("longer")), ["lang", "phrase"], "left"
        )
        .filter(
            F.isnull("longer")
            | (_to_decimal("longer") * 100 < _to_decimal("a") * subsumption_percent)
        )
    )
    split_cols = {
        "left": subphrase(1, split_pos),
        "right": subphrase(split_pos + 1, length),
    }
    splits = stage(
        candidates.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), length - 1))
        ).withColumns(split_cols),
        "cuts",
    )

    totals = with_accurate_size_stats(
        counts.filter(length == 0).select("lang", F.col("count").alias("n"))
    )
    joined = lookup_join(splits, totals, ["lang"])
    for side, count_col in (("left", "l"), ("right", "r")):
        side_counts = counts.select(
            "lang", F.col("phrase").alias(side), F.col("count").alias(count_col)
        )
        joined = lookup_join(joined, side_counts, ["lang", side], skewed_like=splits)
    score = F.call_function(
        "div",
        _to_decimal("a") * _to_decimal("n") * 1000,
        _to_decimal("l") * _to_decimal("r"),
    ).alias("score")
    min_scores = joined.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct(score, split_pos, "l", "r")).alias("weakest")
    )
    return min_scores.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def mine_collocations(
    docs: DataFrame,
    top_k: int = 2_000,
    max_words: int = 5,
    min_count: int = 100,
    subsumption_percent: int = 100,
    partitioner: RangePartitioner = EDGE_RANGES,
) -> DataFrame:
    """Return the ``top_k`` collocations per language, with a 1-based ``rank`` by score, then count, then phrase.

    See ``count_phrases`` for tokenization and edge cases, and ``score_collocations`` for the other columns.
    """
    scored = score_collocations(
        count_phrases(docs, max_words, min_count, partitioner), subsumption_percent
    )
    # Take the top k per salt bucket first, so that no single task ranks all of a language's phrases.
    salt = F.pmod(
        F.xxhash64("phrase"), F.lit(get_shuffle_partitions(docs.sparkSession))
    )
    for partition_cols in (["lang", salt], ["lang"]):
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(
                F.desc("score"), F.desc("a"), "phrase"
            )
        )
        scored = scored.withColumn("rank", rank.cast("long")).filter(
            F.col("rank") <= top_k
        )
    return scored.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _to_decimal(col_name: str) -> Column:
    return F.col(col_name).cast("decimal(38, 0)")
