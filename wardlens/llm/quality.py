"""Line-level quality filtering: remove failing lines, then reject documents that lose too much text.

All rules are per-row column expressions, so there is no shuffle and no Python runs on executors.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.expressions import (
    WORD,
    let,
    find_matches,
    or_empty,
    index_range,
    total,
    with_computed_columns,
    word_count,
)
from wardlens.llm.frames import PassthroughFrame

REPEAT_WINDOW = 5

SYMBOL = r"[#*$%&|<>]"
# Symbols, and runs of exclamation or question marks.
NOISE = r"[#*$%&|<>{}^~]+|[!?]{2,}"
SENTENCE_END = r"""[.!?…؟۔।]["'”’»)\]]*(?:\s|$)|[。！？]"""
MENU_SEPARATOR = r"\s[|»›>·•](?=\s|$)"

# Web page link and button labels in English, French, German and Spanish, matched against a whole line.
NAVIGATION_LINES = (
    *(
        "back to top",
        "click here",
        "contact us",
        "home",
        "log in",
        "next page",
        "previous page",
        "read more",
    ),
    *("share this", "sign in", "sign up", "skip to content"),
    *("accueil", "cliquez ici", "lire la suite", "page suivante", "se connecter"),
    *("anmelden", "hier klicken", "nächste seite", "startseite", "weiterlesen"),
    *("haz clic aquí", "iniciar sesión", "inicio", "leer más", "página siguiente"),
)

# Legal and technical notices in the same languages, matched anywhere in a short line.
BOILERPLATE_PHRASES = (
    *(
        "all rights reserved",
        "cookie policy",
        "enable javascript",
        "licensed under",
        "lorem ipsum",
    ),
    *(
        "privacy policy",
        "released under the",
        "subscribe to our newsletter",
        "terms of service",
        "terms of use",
    ),
    *("use cookies", "uses cookies"),
    *("politique de confidentialité", "tous droits réservés", "utilise des cookies"),
    *("alle rechte vorbehalten", "datenschutzerklärung", "verwendet cookies"),
    *("política de privacidad", "todos los derechos reservados", "utiliza cookies"),
)
# A copyright sign followed by a year identifies a notice in any language.
COPYRIGHT = r"©\s*\d{4}"

LINE_RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Phrase lists and thresholds for the line-level and document-level rules."""

    navigation_lines: tuple[str, ...] = NAVIGATION_LINES
    max_menu_item_words: int = 3
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_chars: int = 200
    max_notice_words: int = 14
    max_noise_percent: int = 15
    max_lost_percent: int = 30
    min_words: int = 10
    max_repeat_percent: int = 20


def _build_alternation(phrases: tuple[str, ...]) -> str:
    return f"(?iu:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def find_line_violation(line: Column, rules: QualityRules) -> Column:
    """Return the first of ``LINE_RULES`` that a line violates, or null. Blank lines always pass.

    Navigation matches a known link label or a list of short items between separators. Boilerplate matches a known
    notice or ``COPYRIGHT`` in short lines only, so longer sentences that mention one are kept. Punctuation
    fails if the line has no sentence terminator or contains too much ``NOISE``.
    """
    is_short = F.length(line) <= rules.max_notice_chars
    non_alnum = r"[^\p{L}\p{N}]*"
    is_link = is_short & line.rlike(
        rf"^{non_alnum}{_build_alternation(rules.navigation_lines)}{non_alnum}$"
    )
    is_menu = let(
        F.regexp_count(line, F.lit(MENU_SEPARATOR)),
        lambda num_seps: (num_seps > 0)
        & (word_count(line) - num_seps <= rules.max_menu_item_words * (num_seps + 1)),
    )
    has_few_words = is_short & line.rlike(
        rf"^\s*+(?:\S++\s*+){{0,{rules.max_notice_words}}}+$"
    )
    is_notice = has_few_words & line.rlike(
        rf"(?<!\p{{L}}){_build_alternation(rules.boilerplate_phrases)}(?!\p{{L}})|{COPYRIGHT}"
    )
    noise_chars = F.length(F.array_join(find_matches(line, NOISE), ""))
    is_noisy = (
        noise_chars.cast("long") * 100
        > F.length(line).cast("long") * rules.max_noise_percent
    )
    return (
        F.when(~line.rlike(WORD), F.lit(None))
        .when(is_link | is_menu, "navigation")
        .when(is_notice, "boilerplate")
        .when(~line.rlike(SENTENCE_END) | is_noisy, "punctuation")
    )


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The items' natural sort order must start with that key."""

    def filter_sorted(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            ),
        )

    return let(F.sort_array(items), filter_sorted)


def count_repeated_words(words: Column, ngram_size: int = REPEAT_WINDOW) -> Column:
    """Count the words of a precomputed array that are covered by an n-gram occurring in it more than once.

    N-grams are compared by hash first, and only the few with matching hashes are compared as text.
    """
    num_ngrams = F.greatest(F.size(words) - ngram_size + 1, F.lit(0))
    low_mask = (1 << 32) - 1

    def hash_ngrams(hashes: Column) -> Column:
        return F.transform(
            index_range(num_ngrams),
            lambda start: F.xxhash64(*(hashes[start + k] for k in range(ngram_size))),
        )

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(low_mask).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, ngram_size)).alias("text"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        return total(
            F.transform(
                starts,
                lambda start, i: F.least(
                    start - F.get(starts, i - 1), F.lit(ngram_size)
                ),
            )
        )

    def count_repeats(hashes: Column) -> Column:
        # Longs sort much faster than structs, so pack each n-gram's start index into the low 32 bits of its hash.
        packed = F.transform(
            hashes, lambda ngram_hash, start: ngram_hash.bitwiseAND(~low_mask) + start
        )
        candidates = F.transform(
            _filter_duplicates_by_key(packed, lambda x: F.shiftright(x, 32)),
            resolve_ngram,
        )
        duplicates = _filter_duplicates_by_key(candidates, lambda ngram: ngram["text"])
        return F.when(
            F.size(F.array_distinct(hashes)) < num_ngrams,
            let(F.sort_array(duplicates["start"]), count_covered_words),
        )

    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.zeroifnull(let(let(word_hashes, hash_ngrams), count_repeats))


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Clean each document line by line and flag whether to keep it. Adds:

    - ``clean_text``, with failing lines removed, and ``lost_chars``, the character count of those lines;
    - ``n_navigation_lines``, ``n_boilerplate_lines`` and ``n_punctuation_lines``;
    - metrics on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank
      lines that duplicate an earlier line) and ``n_repeat_words`` (see ``count_repeated_words``);
    - ``base_failed``, true if there are too few words or too many repeated words;
    - ``kept``, true unless ``base_failed`` is set or too large a fraction of the characters was removed.

    Null text is treated as empty and stays null; both are rejected. Long texts are never truncated. Rows are
    evaluated independently, so null or duplicate ids and duplicate rows pass through. Empty input yields empty output.
    """
    passthrough = PassthroughFrame(docs, "text")
    text = or_empty("text")
    words = F.col("words")
    lines = F.col("lines")
    violations = F.col("faults")
    passing_lines = F.filter(lines, lambda line, i: violations[i].isNull())
    failing_lines = F.filter(lines, lambda line, i: violations[i].isNotNull())
    non_blank_lines = F.filter(lines, lambda line: line.rlike(WORD))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": let(
            non_blank_lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": count_repeated_words(words),
        "lost_chars": F.length(F.concat_ws("", failing_lines)),
        **{
            f"n_{rule}_lines": F.size(violations)
            - F.size(F.array_remove(violations, rule))
            for rule in LINE_RULES
        },
    }
    metrics_df = with_computed_columns(
        passthrough.rows,
        lines=F.split(text, "\n"),
        faults=F.transform(lines, lambda line: find_line_violation(line, rules)),
        words=find_matches(text, WORD),
        counts=F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        ),
    ).select("*", "counts.*")

    n_words = F.col("n_words")
    is_repetitive = F.col("n_repeat_words") * 100 > n_words * rules.max_repeat_percent
    base_failed = (n_words < rules.min_words) | is_repetitive
    exceeds_loss_limit = (
        F.col("lost_chars") * 100 > F.length(text).cast("long") * rules.max_lost_percent
    )
    result_cols = {
        "clean_text": F.when(F.isnotnull("text"), F.concat_ws("\n", passing_lines)),
        "base_failed": base_failed,
        "kept": ~base_failed & ~exceeds_loss_limit,
    }
    return passthrough.restore(
        metrics_df.withColumns(result_cols), *counts, *result_cols
    )
