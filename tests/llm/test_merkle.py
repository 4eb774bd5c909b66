"""Tests for Merkle tree fingerprints."""

import hashlib
import random
import re
from os.path import commonprefix

from tests.llm.corpus import collect_sorted_by_id, create_documents_df, generate_lines
from tests.support import create_df, collect_rows
from wardlens.llm.expressions import with_computed_columns
from wardlens.llm.merkle import (
    edit_bounds,
    fingerprint_documents,
    tree_similarity,
    locate_edits,
    merkle_tree,
)


def node_hash(level, *content):
    return hashlib.sha256(":".join([level, *content]).encode()).hexdigest()


def root_of(text):
    sections = [[]]
    for paragraph in re.findall(r"[^\n]+[\r\n]*|\n+", text):
        if re.match("#{1,6} ", paragraph):
            sections.append([])
        sentences = re.findall(r"[^.!?]+[.!?]*\s*|[.!?]+\s*", paragraph, re.ASCII)
        sections[-1].append(
            node_hash(
                "paragraph",
                *(node_hash("sentence", sentence) for sentence in sentences),
            )
        )
        if sections[-1][-1][0] in "01" or paragraph.endswith(("\n\n", "\n\r\n")):
            sections.append([])
    return node_hash(
        "root", *(node_hash("section", *section) for section in sections if section)
    )


def create_versions_df(spark, pairs):
    texts_df = create_df(
        spark,
        "doc_id long, before string, after string",
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
    )
    return with_computed_columns(
        texts_df, old=merkle_tree("before"), new=merkle_tree("after")
    )


def test_root_hashes_match_reference_and_depend_on_every_character(spark):
    texts = [
        "",
        "\n",
        "a",
        "a\n",
        "a\n\n",
        "\na",
        "a b",
        "a  b",
        "a.b",
        "a.\r\n\r\nb",
        "...!",
        "x\n## Title\né🙂",
    ]
    texts.append("\n".join(generate_lines("many", 60)))
    rows = collect_sorted_by_id(
        fingerprint_documents(create_documents_df(spark, texts))
    )
    assert [row["fingerprint"] for row in rows] == list(map(root_of, texts))
    assert len({row["fingerprint"] for row in rows}) == len(texts)
    assert [
        sum(section["length"] for section in row["tree"]["sections"]) for row in rows
    ] == list(map(len, texts))
    assert len(rows[-1]["tree"]["sections"]) > 2


def test_similarity_decreases_as_more_lines_change(spark):
    original = generate_lines("original", 40)
    replacements = generate_lines("other", 40)
    pairs = [
        ("\n".join(original), "\n".join(replacements[:n] + original[n:]))
        for n in (0, 1, 10, 30, 40)
    ]
    trees = create_versions_df(spark, pairs)
    scores = [
        row["score"]
        for row in collect_sorted_by_id(
            trees.select("doc_id", tree_similarity(trees.old, trees.new).alias("score"))
        )
    ]
    assert (
        1 == scores[0] > scores[1] > 0.9 > scores[2] > 0.6 > scores[3] > scores[4] == 0
    )


def test_locate_edits_returns_changed_spans(spark):
    body = [line + "\n" for line in generate_lines("body", 50)]
    revisions = [
        body,
        [*body[:20], "Rewritten 🙂.\n", *body[21:]],
        [*body[:7], "Inserted.\n", *body[7:]],
        body[:30] + body[31:],
        [*body, body[3]],
        [*body[:10], body[11], body[10], *body[12:]],
    ]
    pairs = [("".join(body), "".join(revision)) for revision in revisions] + [
        (None, "New.")
    ]
    trees = create_versions_df(spark, pairs)
    actual = collect_rows(locate_edits(trees.union(trees), "old", "new"))
    assert sorted(
        (doc_id, side, pairs[doc_id][side == "new"][start:end])
        for doc_id, side, start, end in actual
    ) == sorted(
        [
            (1, "old", body[20]),
            (1, "new", "Rewritten 🙂.\n"),
            (2, "new", "Inserted.\n"),
            (3, "old", body[30]),
            (4, "new", body[3]),
            *((5, side, body[pos]) for side in ("old", "new") for pos in (10, 11)),
            (6, "new", "New."),
        ]
    )


def reference_edit_bounds(before, after):
    versions = [
        re.findall(r"[^\n]+[\r\n]*|\n+", text or "") for text in (before, after)
    ]
    if versions[0] == versions[1]:
        return None
    prefix = commonprefix(versions)
    suffix = commonprefix([paragraphs[len(prefix) :][::-1] for paragraphs in versions])
    return len("".join(prefix)), *(
        len("".join(paragraphs)) - len("".join(suffix)) for paragraphs in versions
    )


def test_edit_bounds_match_reference(spark):
    rng, paragraph_pool = random.Random(3), [
        *(line + "\n" for line in generate_lines("stock", 4)),
        "é🙂.\n\n",
        "## Title\n",
    ]

    def generate_text(paragraph_limit):
        return "".join(rng.choices(paragraph_pool, k=rng.randrange(paragraph_limit)))

    contexts = [(generate_text(20), generate_text(20)) for _ in range(200)]
    pairs = [
        (prefix + generate_text(3) + suffix, prefix + generate_text(3) + suffix)
        for prefix, suffix in contexts
    ]
    pairs += [
        (None, ""),
        (None, "New."),
        ("Old.", ""),
        ("a\n" * 3, "a\n" * 5),
        ("a", "a\n"),
    ]
    trees = create_versions_df(spark, pairs)
    actual = collect_rows(trees.select("doc_id", edit_bounds(trees.old, trees.new)))
    assert sorted(actual) == [
        (doc_id, reference_edit_bounds(*pair)) for doc_id, pair in enumerate(pairs)
    ]


def test_handles_edge_case_rows(odd_docs, odd_rows, no_docs, capsys):
    result = fingerprint_documents(odd_docs).select("doc_id", "fingerprint", "size")
    assert collect_rows(result) == [
        (doc_id, root_of(text or ""), "own") for doc_id, text, _ in odd_rows
    ]
    assert fingerprint_documents(no_docs).count() == 0
    result.explain()
    assert "Python" not in capsys.readouterr().out
