"""Phrase and regex matching in notes, with overlap resolution.

Input notes should come from ``corpus.partition_by_note``. Every match has a ``note_id``, the
matched ``text``, the ``entry_id`` and ``label`` of its lexicon entry, and a zero-based span from
``start`` to ``end`` (exclusive). The cost is linear in note length.
"""

import logging
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import batched

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wardlens.functions.text import TOKEN, lower_case, split_tokens, tokenize
from wardlens.notes.corpus import pool_findings, join_findings
from wardlens.notes.literals import (
    find_candidate_pairs,
    fold_case,
    extract_required_literals,
)
from wardlens.operators.joins import lookup_join, with_accurate_size_stats
from wardlens.operators.summaries import union_all
from wardlens.sources.hospital import deduplicate_entries
from wardlens.sources.storage import stage

logger = logging.getLogger(__name__)

MATCH_COLUMNS = ["note_id", "start", "end", "text", "entry_id", "label"]
PATTERNS_PER_PASS = 1_000
SEGMENT_TOKENS = 32

_PATTERNS_PER_TABLE = 100_000
_PATTERN_SCHEMA = "entry_id long, label string, phrase string, literals array<string>"
_SEARCH_RESULTS_SCHEMA = (
    "array<struct<entry_id: long, label: string, parts: array<string>>>"
)

# Matches a token and its leading separator characters.
_PREFIXED_TOKEN_PATTERN = r"\G[^\p{L}\p{Nd}]*+" + TOKEN
# Delimit matches with a noncharacter that Unicode reserves for internal use.
_MATCH_DELIMITER = chr(0xFFFF)
# Prevents an empty match from splitting a UTF-16 surrogate pair, such as an emoji.
_NOT_MID_CHARACTER = r"(?![\x{DC00}-\x{DFFF}])"


def find_phrase_matches(notes: DataFrame, phrases: DataFrame) -> DataFrame:
    """Match phrases against consecutive tokens in the lowercased notes.

    Spans are token offsets, and ``text`` is the matched tokens joined by single spaces.
    """
    tokenized_phrases = with_accurate_size_stats(
        phrases.select("entry_id", "label", tokenize("phrase").alias("tokens"))
    )
    tokenized_notes = notes.select("note_id", tokenize("text").alias("tokens"))
    matches = _match_runs(
        _split_into_segments(tokenized_notes, tokenized_phrases),
        tokenized_phrases,
        fold=lambda token: token,
    )
    start = F.col("segment") * SEGMENT_TOKENS + F.col("place")
    span_columns = {
        "start": start,
        "end": start + F.col("length"),
        "text": F.col("run"),
    }
    return matches.withColumns(span_columns).select(*MATCH_COLUMNS)


def find_phrase_spans(notes: DataFrame, phrases: DataFrame) -> DataFrame:
    """Match phrases case-insensitively against consecutive tokens in the original notes.

    Spans are code point offsets, ``text`` is the original substring, and ``length`` is the
    number of tokens.
    """

    def concat_pieces(start: Column | int, count: Column | int) -> Column:
        return F.concat_ws("", F.slice("pieces", start, count))

    tokenized_phrases = with_accurate_size_stats(
        phrases.select("entry_id", "label", split_tokens("phrase").alias("tokens"))
    )
    tokenized_notes = notes.select(
        "note_id",
        split_tokens("text").alias("tokens"),
        F.regexp_extract_all("text", F.lit(_PREFIXED_TOKEN_PATTERN), 0).alias("pieces"),
    )
    segment_length = F.length(concat_pieces(1, SEGMENT_TOKENS))
    position = F.col("place")
    offset = (
        _running_total(segment_length, Window.partitionBy("note_id").orderBy("segment"))
        - segment_length
    )
    segments = _split_into_segments(tokenized_notes, tokenized_phrases).withColumn(
        "offset", offset
    )

    first_token = F.col("tokens")[position]
    span_columns = {
        "start": F.col("offset")
        + F.length(concat_pieces(1, position + 1))
        - F.length(first_token),
        "text": F.concat(first_token, concat_pieces(position + 2, F.col("length") - 1)),
    }
    return (
        _match_runs(segments, tokenized_phrases, fold=lower_case)
        .withColumns(span_columns)
        .withColumn("end", F.col("start") + F.length("text"))
        .select(*MATCH_COLUMNS, "length")
    )


def _running_total(lengths: Column, order: WindowSpec) -> Column:
    return (
        F.sum(lengths).over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )


def _split_into_segments(tokenized_notes: DataFrame, phrases: DataFrame) -> DataFrame:
    """Split each note's arrays into short segments that overlap enough to fit the longest phrase.

    Each token row can then include its context at a cost that is independent of note length.
    """
    segment_size = SEGMENT_TOKENS + (
        phrases.agg(F.max(F.array_size("tokens"))).first()[0] or 0
    )
    array_columns = [name for name in tokenized_notes.columns if name != "note_id"]
    starts = F.sequence(F.lit(1), F.array_size("tokens") + 1, F.lit(SEGMENT_TOKENS))
    slices = F.transform(
        starts,
        lambda start: F.struct(
            *(F.slice(name, start, segment_size).alias(name) for name in array_columns)
        ),
    )
    segments = tokenized_notes.select(
        "note_id", F.posexplode(slices).alias("segment", "lists")
    )
    return segments.select("note_id", "segment", "lists.*")


def _match_runs(
    segments: DataFrame, phrases: DataFrame, fold: Callable[[Column], Column]
) -> DataFrame:
    """Return the ``place`` and ``length`` of each token n-gram that matches a phrase after ``fold``.

    An n-gram is built only if a phrase has the same first token and length. Phrases with identical
    tokens are deduplicated, keeping the first entry.
    """
    phrase_prefixes = phrases.select(
        fold(F.get("tokens", 0)).alias("opening"),
        F.array_size("tokens").alias("length"),
    ).distinct()
    entries = deduplicate_entries(
        phrases, fold(F.concat_ws(" ", "tokens")).alias("run"), "entry_id", "label"
    )
    tokens = (
        segments.select("*", F.posexplode("tokens").alias("place", "token"))
        .filter(F.col("place") < SEGMENT_TOKENS)
        .withColumn("opening", fold(F.col("token")))
    )
    ngram = fold(
        F.concat_ws(" ", F.slice("tokens", F.col("place") + 1, F.col("length")))
    )
    is_in_bounds = F.col("place") + F.col("length") <= F.array_size("tokens")
    ngrams = (
        lookup_join(tokens, phrase_prefixes, ["opening"], sample_by="note_id")
        .filter(is_in_bounds)
        .withColumn("run", ngram)
    )
    unigrams = tokens.withColumnRenamed("opening", "run")
    return lookup_join(
        ngrams, entries, ["run"], skewed_like=unigrams, sample_by="note_id"
    )


def find_pattern_spans(
    notes: DataFrame, patterns: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Find the non-empty matches of each regex, searching each independently from left to right.

    Spans are code point offsets. Invalid patterns are logged and skipped. A pattern runs only on notes that
    contain one of its required literals. Up to ``PATTERNS_PER_PASS`` patterns are inlined in the query plan.
    Larger sets are joined to the notes through a literal index, with the same result. Only patterns without
    literals require a full scan of the notes; they run in batches of ``PATTERNS_PER_PASS``.
    """
    entries = patterns.select("entry_id", "label", "phrase")
    flags = "(?iu)" if ignore_case else ""
    spark = notes.sparkSession
    notes = notes.select(
        "note_id",
        F.replace(
            "text", F.lit(_MATCH_DELIMITER), F.lit("\N{REPLACEMENT CHARACTER}")
        ).alias("text"),
    )
    if len(head_rows := entries.take(PATTERNS_PER_PASS + 1)) <= PATTERNS_PER_PASS:
        return _search_inline_patterns(
            notes, _prepare_patterns(spark, head_rows), flags
        )

    batches = (
        _prepare_patterns(spark, rows)
        for rows in batched(entries.toLocalIterator(), _PATTERNS_PER_TABLE)
    )
    valid_patterns = union_all(
        stage(spark.createDataFrame(rows, _PATTERN_SCHEMA), "patterns")
        for rows in batches
    )
    unindexed_batches = batched(
        valid_patterns.filter(F.size("literals") == 0).toLocalIterator(),
        PATTERNS_PER_PASS,
    )
    unindexed_matches = (
        stage(_search_inline_patterns(notes, rows, flags), "matches")
        for rows in unindexed_batches
    )
    return reduce(
        pool_findings,
        unindexed_matches,
        _search_candidates(notes, valid_patterns, flags),
    )


def _prepare_patterns(spark: SparkSession, rows: Sequence[Row]) -> list[Row]:
    """Return the valid patterns, each with its required ``literals``."""
    non_null_batches = batched(
        (row for row in rows if row.phrase is not None), PATTERNS_PER_PASS
    )
    valid_rows = (
        row
        for batch in non_null_batches
        for row in _filter_valid_patterns(spark, batch)
    )
    return [
        Row(**row.asDict(), literals=extract_required_literals(row.phrase))
        for row in valid_rows
    ]


def _split_on_matches(regex: Column) -> Column:
    """Split the text into alternating unmatched and matched parts."""
    return F.split(
        F.regexp_replace(
            "text", regex, F.lit(f"{_MATCH_DELIMITER}$0{_MATCH_DELIMITER}")
        ),
        _MATCH_DELIMITER,
    )


def _search_inline_patterns(
    notes: DataFrame, patterns: Sequence[Row], flags: str
) -> DataFrame:
    def build_search_expr(pattern: Row) -> Column:
        literal_checks = [
            F.col("folded").contains(literal) for literal in pattern.literals
        ] or [F.lit(True)]
        parts = F.when(
            F.greatest(F.lit(False), *literal_checks),
            _split_on_matches(F.lit(flags + _add_surrogate_guard(pattern.phrase))),
        )
        return F.struct(
            F.lit(pattern.entry_id).cast("bigint"),
            F.lit(pattern.label).cast("string"),
            parts,
        )

    search_results = F.array(*map(build_search_expr, patterns)).cast(
        _SEARCH_RESULTS_SCHEMA
    )
    return _parts_to_spans(
        notes.withColumn("folded", fold_case(F.col("text"))).select(
            "note_id", F.inline(search_results)
        )
    )


def _search_candidates(notes: DataFrame, patterns: DataFrame, flags: str) -> DataFrame:
    pairs = lookup_join(
        find_candidate_pairs(notes, patterns),
        patterns.drop("literals"),
        ["entry_id"],
        sample_by="note_id",
    )
    parts = _split_on_matches(
        F.format_string(flags + _add_surrogate_guard("%s"), "phrase")
    ).alias("parts")
    return _parts_to_spans(
        join_findings(notes, pairs, "inner").select(
            "note_id", "entry_id", "label", parts
        )
    )


def _parts_to_spans(search_results: DataFrame) -> DataFrame:
    parts = (
        search_results.select(
            "note_id", "entry_id", "label", F.explode(F.array("parts")).alias("parts")
        )
        .filter(F.array_size("parts") > 1)
        .select(
            "note_id", "entry_id", "label", F.posexplode("parts").alias("place", "part")
        )
        .withColumn("text", F.when(F.col("place") % 2 == 1, F.col("part")))
    )
    end = _running_total(
        F.length("part"), Window.partitionBy("note_id", "entry_id").orderBy("place")
    )
    return (
        parts.withColumn("end", end)
        .filter(F.col("text") != "")
        .withColumn("start", F.col("end") - F.length("text"))
        .select(*MATCH_COLUMNS)
    )


def _add_surrogate_guard(pattern: str) -> str:
    return f"(?:{pattern}){_NOT_MID_CHARACTER}"


def _filter_valid_patterns(spark: SparkSession, patterns: Sequence[Row]) -> list[Row]:
    """Return the patterns Spark's regex engine accepts, bisecting failed batches to isolate invalid ones."""
    validation_exprs = [
        F.lit("").rlike(regex)
        for row in patterns
        for regex in (row.phrase, _add_surrogate_guard(row.phrase))
    ]
    try:
        spark.sql("VALUES (0)").select(F.array(*validation_exprs)).collect()
    except SparkRuntimeException as error:
        if error.getCondition() != "INVALID_PARAMETER_VALUE.PATTERN":
            raise
        if len(patterns) == 1:
            logger.warning("Skipping the invalid pattern %r.", patterns[0].phrase)
            return []
        middle = len(patterns) // 2
        return _filter_valid_patterns(
            spark, patterns[:middle]
        ) + _filter_valid_patterns(spark, patterns[middle:])
    return list(patterns)


def keep_longest(matches: DataFrame, length: str | None = None) -> DataFrame:
    """Drop every match that overlaps a higher-ranked match, even if that match is also dropped.

    Matches rank by longest span (or ``length`` column), then earliest start, then lowest
    ``entry_id``. To avoid pairwise comparisons, matches are exploded into the positions they cover
    and kept only if they rank first at every position.
    """
    start, end = F.col("start"), F.col("end")
    note_window = Window.partitionBy("note_id").orderBy(start, end, "entry_id")
    max_previous_end = F.max(end).over(
        note_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_overlap = (max_previous_end > start) | (F.lead(start).over(note_window) < end)
    match_positions = matches.withColumn(
        "last_bid", F.when(has_overlap, end - 1).otherwise(start)
    ).withColumn("place", F.explode(F.sequence(start, "last_bid")))
    length_desc = F.desc(length or end - start)
    rank_window = Window.partitionBy("note_id", "place").orderBy(
        length_desc, start, "entry_id"
    )
    return (
        match_positions.withColumn("rank", F.row_number().over(rank_window))
        .groupBy(*MATCH_COLUMNS)
        .agg(F.max("rank").alias("rank"))
        .filter(F.col("rank") == 1)
        .drop("rank")
    )
