"""Tests for fill-in-the-middle, using a Python string-slicing reference and round-trip checks."""

import hashlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import answer, create_documents_df
from tests.support import assert_rows, collect_rows
from wardlens.llm import queries, queries_sql
from wardlens.llm.infilling import (
    InfillingConfig,
    fill_in_middle,
    rearrange,
    restore,
    restore_text,
    rotate,
)


def reference_fill_in_middle(doc_id, text):
    digest, text = (
        hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest(),
        text or "",
    )
    random_values = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in ("<P>", "<S>", "<M>"))
        or random_values[2] % 100 >= 90
    ):
        return "plain", None, None, text
    start, end = sorted(value % (len(text) + 1) for value in random_values[:2])
    prefix = "<P>" + text[:start]
    middle = "<M>" + text[start:end]
    suffix = "<S>" + text[end:]
    form, output = (
        ("spm", suffix + prefix + middle)
        if random_values[3] % 100 < 20
        else ("psm", prefix + suffix + middle)
    )
    return form, start, end - start, output


def round_trip(docs, *columns, infilling=InfillingConfig()):
    restored = restore_text(F.col("output"), F.col("form"), infilling).alias("restored")
    output_columns = ["form", "prefix_chars", "middle_chars", "output", restored]
    return collect_rows(
        fill_in_middle(docs, infilling).select(*output_columns, *columns)
    )


@pytest.mark.parametrize(
    "bounds", [(0, 0, 0), (3, 3, 9), (3, 9, 9), (2, 3, 4), (7, 140_001, 300_000)]
)
def test_rotate_swaps_two_blocks_and_preserves_other_bytes(bounds):
    (start, split, end), data = bounds, hashlib.shake_128().digest(300_010)
    buffer = bytearray(data)
    rotate(buffer, start, split, end)
    assert buffer == data[:start] + data[split:end] + data[start:split] + data[end:]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.text("<>PSMé🙂\0", max_size=6), min_size=3, max_size=3),
    st.sampled_from(["psm", "spm"]),
)
def test_arbitrary_splits_round_trip_with_partial_sentinels(parts, form):
    (prefix, middle, suffix), sentinels = parts, InfillingConfig().sentinels
    buffer = bytearray("".join(parts).encode())
    if not any(sentinel in buffer for sentinel in sentinels):
        rearrange(buffer, sentinels, form, len(prefix), len(middle))
        blocks = [f"<P>{prefix}", f"<S>{suffix}"]
        assert (
            buffer.decode()
            == "".join(blocks if form == "psm" else blocks[::-1]) + f"<M>{middle}"
        )
        restore(buffer, sentinels, form)
        assert buffer.decode() == "".join(parts)


def test_short_texts_and_texts_with_sentinels(spark):
    texts = ["é", "a🙂", "x <M> y", "<P", "é\r\n"] * 40
    rows = round_trip(create_documents_df(spark, texts))
    assert rows == [
        (*reference_fill_in_middle(doc_id, text), text)
        for doc_id, text in enumerate(texts)
    ]
    assert {row[0] for row in rows} == {"plain", "psm", "spm"}


def test_custom_sentinels_rates_and_seeds(spark):
    docs = create_documents_df(spark, ["keep <P> as it is, é"] * 30)
    configs = [
        InfillingConfig(100, 100, seed, "<|pre|>", "«mid»", "[s]") for seed in (1, 2)
    ]
    first, second = (round_trip(docs, infilling=infilling) for infilling in configs)
    assert {(row[0], row[3][:3], row[4]) for row in first + second} == {
        ("spm", "[s]", "keep <P> as it is, é")
    }
    assert first != second
    for sentinels in (
        ("<a>", "<a>", "<b>"),
        ("ab", "bc", "x"),
        ("##", "<m>", "<s>"),
        ("", "<m>", "<s>"),
    ):
        with pytest.raises(ValueError, match="Sentinels"):
            InfillingConfig(90, 20, 1, *sentinels)


def test_handles_edge_case_rows(odd_docs, odd_rows, no_docs):
    rows = round_trip(odd_docs.withColumn("form", F.lit(7)), "digest")
    assert Counter(rows) == Counter(
        (*reference_fill_in_middle(doc_id, text), text or "", "own")
        for doc_id, text, _ in odd_rows
    )
    assert round_trip(no_docs) == []


def test_query_matches_reference_sql_without_shuffle(spark, sample_folder, capsys):
    result = queries.infilling_examples(spark, sample_folder)
    assert_rows(result, answer(sample_folder, queries_sql.INFILLING_EXAMPLES))
    result.explain()
    assert "Exchange" not in capsys.readouterr().out
