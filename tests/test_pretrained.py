"""Test pretrained model inference on clinical notes using tiny synthetic ONNX models."""

from functools import partial
from types import SimpleNamespace

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from tests.support import assert_rows, table
from tests.tiny_onnx import build_lookup_model
from wardlens.jobs.note_annotation import store_encoder_embeddings, store_model_entities
from wardlens.notes.onnx_models import OnnxEncoder, OnnxEntityTagger
from wardlens.notes.pretrained import (
    SpacyEntities,
    compute_encoder_embeddings,
    extract_model_entities,
)

WORDS = ["[PAD]", "[UNK]", "[CLS]", "heart", "failure"]


@pytest.fixture
def save_model(tmp_path):
    tokenizer = Tokenizer(
        models.WordLevel(
            {token: token_id for token_id, token in enumerate(WORDS)}, "[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 2)]
    )
    tokenizer.save(f"{tmp_path}/tokenizer.json")

    def save(token_outputs):
        (tmp_path / "model.onnx").write_bytes(
            build_lookup_model(np.array(token_outputs))
        )
        return f"{tmp_path}/model.onnx", f"{tmp_path}/tokenizer.json"

    return save


def test_embeddings_cover_whole_notes_and_ignore_padding(spark, save_model, tmp_path):
    load_encoder = partial(OnnxEncoder, *save_model([[999], [0], [1], [3], [8]]))
    notes = table(
        spark,
        "noteevents",
        "note_id text",
        enumerate(["heart", "heart heart failure", None]),
    )
    coalesced_df = notes.coalesce(1)
    short_row, null_row = (0, 2, [2.0]), (2, 0, None)
    assert_rows(
        store_encoder_embeddings(notes, load_encoder, str(tmp_path)),
        [short_row, (1, 4, [3.75]), null_row],
    )
    assert_rows(
        compute_encoder_embeddings(coalesced_df, load_encoder, max_tokens=3),
        [short_row, (1, 5, [3.2]), null_row],
    )
    assert_rows(
        compute_encoder_embeddings(coalesced_df, load_encoder, 3, truncate=True),
        [short_row, (1, 3, [7 / 3]), null_row],
    )


def test_tagged_entities_keep_their_offsets_across_windows(spark, save_model, tmp_path):
    tags = ["O", "B-PROBLEM", "I-PROBLEM"]
    load_tagger = partial(
        OnnxEntityTagger, *save_model(np.eye(3)[[0, 0, 1, 1, 2]]), tags, max_tokens=3
    )
    texts = ["🙂 heart  failure, no failure heart", "nothing", None]
    expected_spans = [(2, 16, "heart  failure"), (21, 28, "failure"), (29, 34, "heart")]
    notes = table(spark, "noteevents", "note_id text", enumerate(texts))
    assert_rows(
        store_model_entities(notes, load_tagger, str(tmp_path)),
        [(0, [(*span, "PROBLEM") for span in expected_spans]), (1, []), (2, [])],
    )


def test_spacy_entities_are_sorted_by_offset(spark):
    entities = [
        SimpleNamespace(start_char=start, end_char=start + 1, label_="X")
        for start in (2, 0)
    ]
    stub_nlp = SimpleNamespace(
        pipe=lambda texts: [SimpleNamespace(ents=entities) for _ in texts]
    )
    notes = table(spark, "noteevents", "note_id text", [(1, "a b")])
    assert_rows(
        extract_model_entities(notes, lambda: SpacyEntities(stub_nlp)),
        [(1, [(0, 1, "a", "X"), (2, 3, "b", "X")])],
    )
