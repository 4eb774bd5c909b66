"""Tests for line-level and document-level quality filtering. The low-quality text is synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq

from tests.llm import plain
from tests.llm.corpus import (
    answer,
    collect_sorted_by_id,
    create_documents_df,
    generate_lines,
    generate_prose,
    load_sample_texts,
)
from tests.support import assert_rows, collect_rows
from wardlens.llm import queries, queries_sql
from wardlens.llm.quality import LINE_RULES, QualityRules, evaluate_quality

EXPECTED_VIOLATIONS = {
    "Home | About us | Prices | Contact.": "navigation",
    "Shop » Garden » Spades": "navigation",
    "  Read more...": "navigation",
    "© 2201 Nobody. ALL RIGHTS RESERVED.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "« NÄCHSTE SEITE »": "navigation",
    "Tous droits réservés.": "boilerplate",
    "© 2201 Никто.": "boilerplate",
    "Вчера вечером мы долго смотрели новый фильм Home и потом обсуждали его дома.": None,
    "Under the new law every company must publish a privacy policy before it collects any data.": None,
    "best cheap spades buy spades online": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win### big$$$ today%%% here.": "punctuation",
    'She said, "It was 3.5 metres long."': None,
    "A sentence ends here. And this one was cut": None,
    "The rule holds when the first number is large, so x > y, and it fails in all other cases.": None,
    "We walked home.": None,
    "这是一个句子。": None,
    " \t": None,
}


def test_line_rules_remove_violations_and_preserve_prose(spark):
    body = generate_lines("body", 8)
    rows = collect_sorted_by_id(
        evaluate_quality(
            create_documents_df(
                spark,
                [
                    "\n".join([*body[:4], line, *body[4:]])
                    for line in EXPECTED_VIOLATIONS
                ],
            )
        )
    )
    for row, (line, violation) in zip(rows, EXPECTED_VIOLATIONS.items(), strict=True):
        assert [rule for rule in LINE_RULES if row[f"n_{rule}_lines"]] == (
            [violation] if violation else []
        ), line
        assert row["clean_text"] == ("\n".join(body) if violation else row["text"])
        assert (row["lost_chars"], row["kept"]) == (len(line) if violation else 0, True)


def test_quality_results_match_python_reference(spark, sample_folder):
    rng = random.Random(4)
    line_pool = [*EXPECTED_VIOLATIONS, *generate_lines("pool", 30)]
    mixed_texts = [
        "".join(line + rng.choice("\n\n ") for line in rng.choices(line_pool, k=i % 9))
        for i in range(400)
    ]
    for row in collect_sorted_by_id(
        evaluate_quality(
            create_documents_df(
                spark, [*mixed_texts, *load_sample_texts(sample_folder).values()]
            )
        )
    ):
        clean_text, violation_counts, is_kept = plain.evaluate_text_quality(
            row["text"], QualityRules()
        )
        assert (row["clean_text"], row["kept"]) == (clean_text, is_kept)
        assert [row[f"n_{rule}_lines"] for rule in LINE_RULES] == [
            violation_counts[rule] for rule in LINE_RULES
        ]


def test_rejects_document_exceeding_max_lost_percent(spark):
    valid_line = generate_prose("good", 20)[:68] + "."
    docs_df = create_documents_df(
        spark, [f"{valid_line}\n{'x' * 30}", f"{valid_line}\n{'x' * 31}"]
    )
    assert [
        (row["base_failed"], row["kept"])
        for row in collect_sorted_by_id(evaluate_quality(docs_df))
    ] == [(False, True), (False, False)]
    assert all(
        row["kept"]
        for row in collect_sorted_by_id(
            evaluate_quality(docs_df, QualityRules(max_lost_percent=50))
        )
    )


def test_metrics_match_hand_computed_values(spark):
    texts = [
        "a b c d e f x a b c d e f",
        "a a a a a a",
        "a a a a a",
        "#é🙂 <b>\n\n \n \n#é🙂 <b>\n#é🙂 <b> ",
    ]
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    expected = [
        (13, 13, 0, 0, 12, True),
        (6, 6, 0, 0, 6, True),
        (5, 5, 0, 0, 0, True),
        (6, 18, 9, 1, 0, True),
    ]
    assert_rows(
        evaluate_quality(create_documents_df(spark, texts)).select(*metric_cols),
        expected,
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, odd_rows, no_docs):
    result_df = evaluate_quality(odd_docs).select(
        "doc_id", "clean_text", "kept", "words"
    )
    expected = [
        (
            doc_id,
            "" if doc_id == 4 else text,
            text is not None and doc_id in (3, 5, 6, None),
            "own",
        )
        for doc_id, text, _ in odd_rows
    ]
    assert Counter(collect_rows(result_df)) == Counter(expected)
    assert evaluate_quality(no_docs).count() == 0


def test_query_matches_sql_and_labels_without_python_udfs_or_shuffle(
    spark, sample_folder, capsys
):
    result_df = queries.quality_rules(spark, sample_folder)
    assert_rows(
        result_df.select(result_df.columns[:7]),
        answer(sample_folder, queries_sql.QUALITY_MEASURES),
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))

    rows_by_id = {
        row["doc_id"]: row
        for row in collect_sorted_by_id(result_df)
        if row["n_words"] >= 10
    }
    labels = pq.read_table(f"{sample_folder}/labels.parquet").to_pylist()
    label_matches = [
        rows_by_id[row["doc_id"]]["kept"] == row["quality"]
        for row in labels
        if row["doc_id"] in rows_by_id
    ]
    assert sum(label_matches) / len(label_matches) > 0.93
