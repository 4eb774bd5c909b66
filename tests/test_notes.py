"""Tests for entity extraction and sentiment against worked examples and brute force. All notes are synthetic."""

import math
import random

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_rows, create_df, collect_rows, table
from wardlens.notes import entities, matching, negation, sentiment, signals
from wardlens.notes.literals import find_candidate_pairs, extract_required_literals

TOKEN = regex.compile(r"(?:[\p{L}\p{Nd}]|(?<=\p{Nd})\.(?=\p{Nd}))+")
PHRASES = [
    "a",
    "A b",
    "a-b",
    "b cc",
    "cc a b",
    "a a",
    "é 1.5",
    "hypotension",
    "cc hypotension",
    "--",
]
PATTERNS = ["a b?", "[0-9]+(?:[.][0-9]+)?", "c*", "(unclosed", "b c", "a)(b", "ten"]


def create_notes_df(spark, texts):
    return table(spark, "noteevents", "note_id text", enumerate(texts))


@pytest.fixture(scope="module")
def entries():
    phrases_by_kind = {
        "rule_pattern": PATTERNS,
        "term": PHRASES,
        "rule_phrase": PHRASES,
        "pattern": PATTERNS,
    }
    pairs = [
        (kind, phrase)
        for kind, phrases in phrases_by_kind.items()
        for phrase in phrases
    ]
    return [
        (entry_id, *entry, f"L{entry_id}" if entry_id % 5 else None)
        for entry_id, entry in enumerate(pairs)
    ]


@pytest.fixture(scope="module")
def lexicon(spark, entries):
    return table(spark, "lexicon", "entry_id kind phrase label", entries)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["a", "A", "b", "cc", "CC", "É", "1.5", "x", "Hypotension", "hypotensions"]
    separators = [" ", " ", " ", "-", ", ", "\r\n", "🙂", "\xa0", '. "']
    random_texts = [
        "".join(
            rng.choice(separators) + rng.choice(words) for _ in range(rng.randrange(40))
        )[1:]
        for _ in range(60)
    ]
    return [None, "", " ", "a a a a", "cc hypotension", *random_texts]


def find_patterns(text, entries, kind):
    for entry_id, entry_kind, phrase, label in entries:
        if entry_kind == kind and phrase not in ("(unclosed", "a)(b"):
            for match in regex.finditer(phrase, text or "", regex.IGNORECASE):
                if match[0]:
                    yield {
                        "span": match.span(),
                        "size": len(match[0]),
                        "key": entry_id,
                        "label": label,
                    }


def find_phrases(text, entries, kind):
    tokens = list(TOKEN.finditer(text or ""))
    for entry_id, entry_kind, phrase, label in entries:
        phrase_tokens = TOKEN.findall(phrase.lower()) if entry_kind == kind else []
        for start in range(len(tokens) if phrase_tokens else 0):
            window = tokens[start : start + len(phrase_tokens)]
            if [token[0].lower() for token in window] == phrase_tokens:
                span = window[0].start(), window[-1].end()
                size = len(window) if kind == "term" else span[1] - span[0]
                yield {
                    "span": span,
                    "size": size,
                    "key": entry_id,
                    "label": label,
                    "first": start,
                    "run": phrase_tokens,
                }


def keep_longest_matches(matches):
    ranked = sorted(
        matches, key=lambda match: (-match["size"], match["span"], match["key"])
    )
    non_overlapping = [
        match
        for rank, match in enumerate(ranked)
        if not any(
            set(range(*match["span"])) & set(range(*other["span"]))
            for other in ranked[:rank]
        )
    ]
    return sort_by_position(non_overlapping)


def sort_by_position(matches):
    return sorted(matches, key=lambda match: (match["span"][0], match["key"]))


@pytest.fixture(scope="module")
def expected(texts, entries):
    """Return each note's text and the expected matches for the three extractors."""
    return [
        {
            "text": text,
            "general": sort_by_position(find_patterns(text, entries, "pattern")),
            "terms": keep_longest_matches(find_phrases(text, entries, "term")),
            "rules": keep_longest_matches(
                [
                    *find_phrases(text, entries, "rule_phrase"),
                    *find_patterns(text, entries, "rule_pattern"),
                ]
            ),
        }
        for text in texts
    ]


def get_matched_text(note, match):
    return note["text"][slice(*match["span"])]


def test_extracts_terms_with_lexicon_too_large_to_broadcast(
    spark, texts, lexicon, expected, as_if_large
):
    assert_rows(
        entities.extract_term_entities(create_notes_df(spark, texts), lexicon),
        [
            (note_id, match["first"] + 1, " ".join(match["run"]), match["label"])
            for note_id, note in enumerate(expected)
            for match in note["terms"]
        ],
    )


def test_spans_are_code_point_offsets_into_original_text(
    spark, texts, lexicon, expected
):
    assert_rows(
        entities.extract_entity_spans(create_notes_df(spark, texts), lexicon),
        [
            (
                note_id,
                extractor,
                match["key"],
                *match["span"],
                get_matched_text(note, match),
                match["label"],
            )
            for note_id, note in enumerate(expected)
            for extractor, field in {"pattern": "general", "term": "terms"}.items()
            for match in note[field]
        ],
    )


def test_annotations_list_each_extractors_matches_in_text_order(
    spark, texts, lexicon, expected
):
    assert_rows(
        entities.annotate(create_notes_df(spark, texts), lexicon),
        [
            (
                note_id,
                note["text"],
                None if note["text"] is None else TOKEN.findall(note["text"].lower()),
                [
                    (get_matched_text(note, match).lower(), match["label"])
                    for match in note["general"]
                ],
                [(" ".join(match["run"]), match["label"]) for match in note["terms"]],
                [
                    (get_matched_text(note, match), match["label"])
                    for match in note["rules"]
                ],
                sum(match["run"] == ["hypotension"] for match in note["terms"]),
            )
            for note_id, note in enumerate(expected)
        ],
    )


def test_large_note_is_searched_without_truncation(spark, lexicon):
    repeats = 40_000
    notes = create_notes_df(
        spark, ["x É 1.5; " * repeats + "Hypotension" + " " * 200_000]
    )
    summary_df = entities.extract_rule_entities(notes, lexicon).agg(
        F.count("*"), F.max("end_offset")
    )
    assert collect_rows(summary_df) == [(repeats + 1, 9 * repeats + 11)]


def test_mentions_match_whole_entities_case_insensitively(spark):
    entity_list = [
        ("Hypotension", "A"),
        ("hypotension", None),
        ("severe hypotension", "A"),
    ]
    df = create_df(spark, f"found {entities.ENTITY_LIST_SCHEMA}", [(entity_list,)])
    assert collect_rows(
        df.select(entities.count_matching_entities("found", "HYPOTENSION"))
    ) == [(2,)]


def test_every_sentiment_rule(spark):
    words = [
        ("valence", "good", 2.0),
        ("valence", "bad", -2.0),
        ("valence", "odd", None),
    ]
    words += [
        ("booster", "very", 0.3),
        ("booster", "barely", -0.3),
        ("negator", "not", None),
    ]
    valence_sums = {
        "good": 2,
        "table!": 0,
        "": 0,
        "very odd": 0,
        "good bad!!": 0,
        "not not good": -1.48,
        "not a b good": -1.48,
        "not a b c good": 2,
        "very very bad": -2.6,
        "barely good": 1.7,
        "it is GOOD": 2.733,
        "IT IS GOOD": 2,
        "Good": 2,
        "not very BAD": 3.033 * 0.74,
        "good but bad but bad": 1 - 3 - 3,
        "bad!!!!!!": -2 - 4 * 0.292,
        "İZMİR is GOOD": 2.733,
    }
    scores = [total / math.sqrt(total**2 + 15) for total in valence_sums.values()]
    labels = [
        "Neutral" if not score else "Positive" if score > 0 else "Negative"
        for score in scores
    ]
    lexicon = table(spark, "lexicon", "kind phrase weight", words)
    scored = sentiment.score_note_sentiment(
        create_notes_df(spark, [*valence_sums, None]), lexicon
    )
    assert_rows(scored, zip(range(len(valence_sums)), scores, labels))


def test_sentiment_label_thresholds_are_inclusive(spark):
    scores = create_df(spark, "s double", [(0.05,), (-0.05,), (0.0499,), (None,)])
    labels = collect_rows(scores.select(sentiment.classify_sentiment("s")))
    assert labels == [("Positive",), ("Negative",), ("Neutral",), (None,)]


def test_counts_mentions_of_term_with_punctuation(spark):
    lexicon = table(
        spark, "lexicon", "entry_id kind phrase label", [(1, "term", "x-ray", "TEST")]
    )
    notes = create_notes_df(spark, ["Chest X-ray done, x ray clear"])
    assert entities.count_mentions(notes, lexicon, "X-ray").first().x_ray_mentions == 2
    assert (
        entities.compare_entities(notes, lexicon)
        .select(entities.count_matching_entities("terms", "X-ray"))
        .first()[0]
        == 2
    )


def test_long_pattern_list_is_searched_in_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(matching, "PATTERNS_PER_PASS", 2)
    entries = [
        (entry_id, "pattern", letter, letter.upper())
        for entry_id, letter in enumerate("abc")
    ]
    result_df = entities.extract_general_entities(
        create_notes_df(spark, ["c a b"]),
        table(spark, "lexicon", "entry_id kind phrase label", entries),
    )
    assert_rows(result_df, [(0, 1, "c", "C"), (0, 2, "a", "A"), (0, 3, "b", "B")])


def test_negation_scope_ends_at_next_terminator(spark, as_if_large):
    words = {
        "fever": "rule_phrase",
        "cough": "rule_phrase",
        "no appetite": "rule_phrase",
    }
    words |= {"no": "negator", "denies": "negator"}
    lexicon = table(
        spark,
        "lexicon",
        "entry_id phrase kind",
        [(n, *word) for n, word in enumerate(words.items())],
    )
    cues_by_text = {
        "Denies fever, cough BUT has fever": ["denies", "denies", None],
        "🙂 denies pain,\nNO 38.5 fever.cough": ["no", None],
        "no appetite or fever; no! cough": [None, "no", None],
        "nobody has fever, no butter cough no": [None, "no"],
    }
    result_df = negation.detect_negation(
        create_notes_df(spark, [*cues_by_text, None]), lexicon
    ).orderBy("note_id", "start_offset")
    expected = [
        (note_id, cue is not None, cue)
        for note_id, cues in enumerate(cues_by_text.values())
        for cue in cues
    ]
    assert collect_rows(result_df.select("note_id", "negated", "cue")) == expected


def test_signals_are_aggregated_per_admission(spark):
    entries = [
        (1, "valence", "good", 1.0),
        (2, "valence", "bad", -7.0),
        (3, "term", "hypotension", None),
    ]
    lexicon = table(spark, "lexicon", "entry_id kind phrase weight", entries)
    note_rows = [
        (1, 1, "good hypotension"),
        (2, 1, "bad hypotension, hypotension"),
        (3, 1, None),
        (4, None, "bad"),
    ]
    notes = table(spark, "noteevents", "note_id hadm_id text", note_rows)
    admissions = table(
        spark, "admissions", "hadm_id hospital_expire_flag", [(1, 1), (2, 0)]
    )
    # The two notes score 1 / sqrt(1 + 15) and -7 / sqrt(49 + 15).
    assert_rows(
        signals.compute_admission_signals(notes, lexicon, admissions),
        [(1, 1, 2, (1 / 4 - 7 / 8) / 2, 1, 3), (2, 0, 0, None, 0, 0)],
    )


@pytest.mark.parametrize(
    ("pattern", "literals"),
    [
        (r"[0-9]+ ?(?:mg|mL|units?)", ["mg", "ml", "unit"]),
        (r"dr\. [a-z]+", ["dr. "]),
        (r"(?:severe )?(sepsis|septic)", ["sep"]),
        (r"fever|[0-9]+", []),
        (r"x*", []),
        (r"\p{L}ose", []),
        (r"[a-c[x]]yz", []),
        (r"(?x)a b", []),
    ],
)
def test_extract_required_literals(pattern, literals):
    assert extract_required_literals(pattern) == literals


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"abB.|", "a?", "b+", "(a|bb)", "(?:ab)*", "(?:a|)", "(?!ab)"])
    ),
    st.text("abB"),
)
def test_every_match_contains_a_required_literal(fragments, text):
    literals = extract_required_literals("".join(fragments))
    match = regex.search("".join(fragments), text)
    assert (
        not match
        or not literals
        or any(literal in match[0].lower() for literal in literals)
    )


def test_large_pattern_set_is_matched_only_against_candidate_notes(spark, as_if_large):
    rng = random.Random(0)
    drugs = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(1_200)
    ]
    patterns = [
        *(f"{drug}s? [0-9]+" for drug in drugs),
        "[0-9]{2}",
        "(broken",
        "ris?k|q",
    ]
    texts = [
        f"é {rng.choice(drugs).upper()} 50, {rng.choice(drugs)}s 5." for _ in range(40)
    ] + ["RIſK", "", None]
    notes = create_notes_df(spark, texts).select("note_id", "text")
    patterns_df = create_df(
        spark,
        "entry_id long, label string, phrase string",
        [(n, "X", p) for n, p in enumerate(patterns)],
    )
    compiled = {
        entry_id: regex.compile(pattern, regex.I)
        for entry_id, pattern in enumerate(patterns)
        if pattern != "(broken"
    }
    searches = (
        (note_id, entry_id, compiled[entry_id].finditer(text or ""))
        for note_id, text in enumerate(texts)
        for entry_id in compiled
    )
    expected = [
        (note_id, *match.span(), match[0], entry_id, "X")
        for note_id, entry_id, matches in searches
        for match in matches
    ]
    assert_rows(
        matching.find_pattern_spans(notes, patterns_df, ignore_case=True), expected
    )

    literals_df = create_df(
        spark,
        "entry_id long, literals array<string>",
        [(entry_id, [drug]) for entry_id, drug in enumerate(drugs)],
    )
    assert 80 <= find_candidate_pairs(notes, literals_df).count() < 100
