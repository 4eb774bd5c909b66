"""Lexicon-based entity extraction from notes.

Three extractors use four kinds of lexicon entries: ``pattern`` for general entities such as dates,
``term`` for biomedical terms, and ``rule_phrase`` and ``rule_pattern`` for user-defined clinical
rules.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.text import lower_case, tokenize
from wardlens.notes.corpus import (
    partition_by_note,
    repartition_like_notes,
    pool_findings,
    join_findings,
)
from wardlens.notes.matching import (
    keep_longest,
    find_pattern_spans,
    find_phrase_matches,
    find_phrase_spans,
)
from wardlens.sources.hospital import filter_by_kind

HYPOTENSION = "hypotension"
ENTITY_LIST_SCHEMA = "array<struct<text: string, label: string>>"
_OFFSET_COLUMNS = {"start": "start_offset", "end": "end_offset"}


def _find_general_matches(corpus: DataFrame, lexicon: DataFrame) -> DataFrame:
    return find_pattern_spans(
        corpus.withColumn("text", lower_case("text")),
        filter_by_kind(lexicon, "pattern"),
    )


def _find_term_matches(corpus: DataFrame, lexicon: DataFrame) -> DataFrame:
    return keep_longest(find_phrase_matches(corpus, filter_by_kind(lexicon, "term")))


def _find_rule_matches(notes: DataFrame, lexicon: DataFrame) -> DataFrame:
    corpus = partition_by_note(notes)
    phrase_matches = find_phrase_spans(
        corpus, filter_by_kind(lexicon, "rule_phrase")
    ).drop("length")
    pattern_matches = find_pattern_spans(
        corpus, filter_by_kind(lexicon, "rule_pattern"), ignore_case=True
    )
    return keep_longest(
        repartition_like_notes(pool_findings(phrase_matches, pattern_matches), notes)
    )


def extract_general_entities(notes: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return all pattern matches in the lowercased notes, including overlaps, numbered per note."""
    position = F.row_number().over(
        Window.partitionBy("note_id").orderBy("start", "entry_id")
    )
    matches = _find_general_matches(partition_by_note(notes), lexicon)
    return matches.select("note_id", position.alias("position"), "text", "label")


def extract_term_entities(notes: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Extract biomedical terms, preferring the longest match. Negated mentions are included."""
    matches = _find_term_matches(partition_by_note(notes), lexicon)
    return matches.select(
        "note_id", (F.col("start") + 1).alias("first_token"), "text", "label"
    )


def extract_rule_entities(notes: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the longest phrase and pattern rule matches, with offsets into the original text."""
    matches = _find_rule_matches(notes, lexicon)
    return matches.select(
        "note_id", "start", "end", "text", "label"
    ).withColumnsRenamed(_OFFSET_COLUMNS)


def extract_entity_spans(notes: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return general entities and terms with offsets into the original text, for highlighting."""
    corpus = partition_by_note(notes)
    pattern_matches = find_pattern_spans(
        corpus, filter_by_kind(lexicon, "pattern"), ignore_case=True
    )
    term_matches = keep_longest(
        find_phrase_spans(corpus, filter_by_kind(lexicon, "term")), "length"
    )

    def with_extractor(matches: DataFrame, extractor: str) -> DataFrame:
        extractor_col = F.lit(extractor).alias("extractor")
        return matches.select(
            "note_id", extractor_col, "entry_id", "start", "end", "text", "label"
        )

    spans = pool_findings(
        with_extractor(pattern_matches, "pattern"), with_extractor(term_matches, "term")
    )
    return spans.withColumnsRenamed(_OFFSET_COLUMNS)


def compare_entities(notes: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return one row per note with its ``general`` entities and ``terms`` as ordered arrays."""
    corpus = partition_by_note(notes)
    matches_by_extractor = {
        "general": _find_general_matches(corpus, lexicon),
        "terms": _find_term_matches(corpus, lexicon),
    }
    return _with_entity_lists(corpus.select("note_id"), matches_by_extractor)


def annotate(
    notes: DataFrame, lexicon: DataFrame, target: str = HYPOTENSION
) -> DataFrame:
    """Annotate notes with tokens, entities from all three extractors and a ``target`` mention count."""
    corpus = partition_by_note(notes)
    matches_by_extractor = {
        "general": _find_general_matches(corpus, lexicon),
        "terms": _find_term_matches(corpus, lexicon),
        "rules": _find_rule_matches(notes, lexicon),
    }
    return _with_entity_lists(corpus, matches_by_extractor).select(
        "note_id",
        "text",
        tokenize("text").alias("tokens"),
        *matches_by_extractor,
        count_matching_entities("terms", target).alias(
            get_mentions_column_name(target)
        ),
    )


def _with_entity_lists(
    corpus: DataFrame, matches_by_extractor: Mapping[str, DataFrame]
) -> DataFrame:
    """Add one ``(text, label)`` array per extractor, in text order and empty if there are no matches."""
    sortable_entity = F.struct(
        "start", "entry_id", F.struct("text", "label").alias("entity")
    )
    sorted_entities = F.sort_array(F.collect_list(sortable_entity))["entity"]
    for name, matches in matches_by_extractor.items():
        corpus = join_findings(
            corpus, matches.groupBy("note_id").agg(sorted_entities.alias(name))
        )
    return corpus.withColumns(
        {
            name: F.coalesce(name, F.array().cast(ENTITY_LIST_SCHEMA))
            for name in matches_by_extractor
        }
    )


def get_mentions_column_name(target: str) -> str:
    """Return the mention count column name for ``target``, such as ``hypotension_mentions``."""
    return "_".join([*re.findall(r"\w+", target.lower()), "mentions"])


def count_matching_entities(entities: Column | str, target: str) -> Column:
    """Count the entities in an array whose tokens exactly match ``target``, regardless of label."""
    return F.size(
        F.filter(
            entities, lambda entity: tokenize(entity["text"]) == tokenize(F.lit(target))
        )
    )


def count_mentions(
    notes: DataFrame, lexicon: DataFrame, target: str = HYPOTENSION
) -> DataFrame:
    """Count exact term matches of ``target`` per note, excluding those covered by a longer term."""
    corpus = partition_by_note(notes)
    return with_mention_counts(corpus.select("note_id"), corpus, lexicon, target)


def with_mention_counts(
    rows: DataFrame, corpus: DataFrame, lexicon: DataFrame, target: str = HYPOTENSION
) -> DataFrame:
    """Add mention counts (see ``count_mentions``) to any DataFrame with a ``note_id`` column."""
    column_name = get_mentions_column_name(target)
    target_tokens = tokenize(F.lit(target))
    candidates = corpus.filter(lower_case("text").contains(F.get(target_tokens, 0)))
    matches = _find_term_matches(candidates, lexicon).filter(
        F.col("text") == F.concat_ws(" ", target_tokens)
    )
    counts = matches.groupBy("note_id").agg(F.count("*").cast("int").alias(column_name))
    return join_findings(rows, counts).fillna({column_name: 0})
