"""Regex prefiltering with required literals and an n-gram index (Cho and Rajagopalan, 2002).

A substring check is much cheaper than a regex search, so a pattern only runs on notes containing one of its literals.
"""

import re
import warnings
from itertools import groupby
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.text import lower_case
from wardlens.operators.joins import lookup_join
from wardlens.sources.storage import stage

GRAM_BYTES = 4

# Escapes, nested character classes and group options that Java and Python parse differently.
_DIALECT_SPECIFIC_SYNTAX = re.compile(
    r"\\(?![dDwWsSbBfnrt])\w|\[(?:\\.|[^\]\\])*\[|\[\^?\]|\(\?(?![:=!>]|<[=!]|i[:)])",
    re.DOTALL,
)
# Letters that match an ASCII letter case-insensitively but do not lowercase to it.
_ASCII_CASE_EQUIVALENTS = {"ſ": "s", "ı": "i", "İ": "i"}


def extract_required_literals(pattern: str) -> list[str]:
    """Return literals such that every match contains at least one after ``fold_case``; empty if unknown."""
    if _DIALECT_SPECIFIC_SYNTAX.search(pattern):
        return []
    try:
        with warnings.catch_warnings(action="ignore", category=FutureWarning):
            return sorted(_pick_most_selective_literals(syntax.parse(pattern)))
    except re.error:
        return []


def _pick_most_selective_literals(sequence) -> set[str]:
    """Return the required set of alternative literals with the greatest minimum length."""
    literal_sets = []
    for is_ascii_literal, nodes in groupby(
        sequence, lambda part: part[0] == syntax.LITERAL and part[1] < 0x80
    ):
        literal_sets += (
            [{bytes(code for _, code in nodes).decode().lower()}]
            if is_ascii_literal
            else map(_extract_node_literals, nodes)
        )
    return max(
        literal_sets,
        key=lambda literals: min(map(len, literals), default=0),
        default=set(),
    )


def _extract_node_literals(part: tuple) -> set[str]:
    match part:
        case (syntax.SUBPATTERN, (*_, subpattern)) | (syntax.ATOMIC_GROUP, subpattern):
            return _pick_most_selective_literals(subpattern)
        case (
            syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT,
            (min_repeats, _, subpattern),
        ) if min_repeats:
            return _pick_most_selective_literals(subpattern)
        case (syntax.BRANCH, (_, branches)) if all(
            branch_literals := list(map(_pick_most_selective_literals, branches))
        ):
            return set().union(*branch_literals)
    return set()


def fold_case(text: Column) -> Column:
    """Case-fold text for literal prefiltering, whether or not the pattern is case-sensitive."""
    for letter, ascii_letter in _ASCII_CASE_EQUIVALENTS.items():
        text = F.replace(text, F.lit(letter), F.lit(ascii_letter))
    return lower_case(text)


def find_candidate_pairs(notes: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the ``(note_id, entry_id)`` pairs where the note may contain one of the pattern's ``literals``.

    Each literal is indexed by its byte n-gram that is rarest across all literals, so the cost scales with
    note length and the number of candidates rather than with the number of patterns.
    """
    literals = patterns.select("entry_id", F.explode("literals").alias("literal"))
    ngrams = _explode_ngrams(
        literals, F.col("literal"), F.least(F.length("literal"), F.lit(GRAM_BYTES))
    )
    ngrams_with_counts = ngrams.join(ngrams.groupBy("gram").count(), "gram")
    rarest_ngrams = ngrams_with_counts.groupBy("entry_id", "literal").agg(
        F.min_by("gram", "count").alias("gram")
    )
    index = stage(rarest_ngrams.select("gram", "entry_id").distinct(), "literal-index")

    ngram_sizes = index.agg(F.collect_set(F.length("gram"))).first()[0]
    notes_with_sizes = notes.withColumn(
        "size", F.explode(F.lit(ngram_sizes).cast("array<int>"))
    )
    note_ngrams = _explode_ngrams(
        notes_with_sizes, fold_case(F.col("text")), F.col("size")
    ).select("note_id", "gram")
    return (
        lookup_join(note_ngrams, index, ["gram"], sample_by="note_id")
        .select("note_id", "entry_id")
        .distinct()
    )


def _explode_ngrams(rows: DataFrame, text: Column, size: Column) -> DataFrame:
    def build_ngrams(text_bytes: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(text_bytes) - size + 1, F.lit(1))
        )
        return F.transform(starts, lambda start: F.substring(text_bytes, start, size))

    return rows.withColumn(
        "gram",
        F.explode(F.flatten(F.transform(F.array(text.cast("binary")), build_ngrams))),
    )
