"""Batch inference over notes with a user-supplied pretrained entity model or contextual encoder.

The caller passes a function that loads the model. It runs once per task, on the executor, so the
model itself is never serialized. ``onnx_models`` adapts exported transformer models.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Span = tuple[int, int, str]
_ENTITY_TYPE = pa.struct(
    {
        "start_offset": pa.int32(),
        "end_offset": pa.int32(),
        "text": pa.string(),
        "label": pa.string(),
    }
)


class EntityModel(Protocol):
    """A named entity recognition model that operates on full texts."""

    def find(self, texts: Sequence[str]) -> Iterable[Iterable[Span]]:
        """Return the ``(start, end, label)`` entity spans of each text, with ``end`` exclusive."""


class Encoder(Protocol):
    """A tokenizer and model that produce contextual token embeddings."""

    def windows(self, text: str, max_tokens: int) -> list[Sequence[int]]:
        """Return the token IDs of the full text, split into windows of at most ``max_tokens``."""

    def token_vectors(self, ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return embeddings of shape (window, token, dimension). ``mask`` is 0 for padding."""


class SpacyEntities:
    """An ``EntityModel`` adapter for a loaded general, biomedical or clinical spaCy pipeline."""

    def __init__(self, language):
        self._language = language

    def find(self, texts: Sequence[str]) -> Iterator[list[Span]]:
        """Yield the entity spans of each text, using the pipeline's labels."""
        for document in self._language.pipe(texts):
            yield [
                (entity.start_char, entity.end_char, entity.label_)
                for entity in document.ents
            ]


def extract_model_entities(
    notes: DataFrame, load_model: Callable[[], EntityModel]
) -> DataFrame:
    """Return each note's ``entities`` (offsets, text and label) in text order; empty for null text."""

    @F.arrow_udf(
        "array<struct<start_offset: int, end_offset: int, text: string, label: string>>"
    )
    def predict_entities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            texts = batch.fill_null("").to_pylist()
            entities = [
                [
                    (start, end, text[start:end], label)
                    for start, end, label in sorted(spans)
                ]
                for text, spans in zip(texts, model.find(texts), strict=True)
            ]
            yield pa.array(entities, pa.list_(_ENTITY_TYPE))

    return notes.select("note_id", predict_entities("text").alias("entities"))


def compute_encoder_embeddings(
    notes: DataFrame,
    load_encoder: Callable[[], Encoder],
    max_tokens: int = 512,
    truncate: bool = False,
    batch_size: int = 32,
) -> DataFrame:
    """Return each note's ``tokens_used`` and mean-pooled ``embedding`` (null if it has no tokens).

    Each encoder window has at most ``max_tokens``. Longer notes are encoded window by window, or
    truncated to the first window if ``truncate`` is set. Padding is excluded from the mean, so an
    embedding does not depend on the other notes in its batch.
    """

    @F.arrow_udf("tokens_used int, embedding array<double>")
    def embed_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_encoder()
        for batch in batches:
            windows = [
                (note_index, window)
                for note_index, text in enumerate(batch.to_pylist())
                if text is not None
                for window in encoder.windows(text, max_tokens)[
                    : 1 if truncate else None
                ]
                if len(window)
            ]
            yield _mean_pool(encoder, windows, len(batch), batch_size)

    return notes.select("note_id", embed_texts("text").alias("pooled")).select(
        "note_id", "pooled.*"
    )


def pad(windows: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded token ID matrix and its attention mask (1 for tokens, 0 for padding)."""
    lengths = np.array([len(window) for window in windows])
    mask = np.arange(lengths.max()) < lengths[:, None]
    ids = np.zeros(mask.shape, np.int64)
    ids[mask] = np.concatenate(windows)
    return ids, mask.astype(np.int64)


def _mean_pool(
    encoder: Encoder,
    windows: list[tuple[int, Sequence[int]]],
    num_notes: int,
    batch_size: int,
) -> pa.StructArray:
    sums, counts = [0.0] * num_notes, [0] * num_notes
    # Batch windows of similar length together to minimize padding.
    windows = sorted(windows, key=lambda entry: len(entry[1]))
    for start in range(0, len(windows), batch_size):
        batch = windows[start : start + batch_size]
        embeddings = encoder.token_vectors(*pad([window for _, window in batch]))
        for (note_index, window), vectors in zip(batch, embeddings, strict=True):
            sums[note_index] = sums[note_index] + vectors[: len(window)].sum(
                axis=0, dtype=np.float64
            )
            counts[note_index] += len(window)
    means = [
        total / count if count else None
        for total, count in zip(sums, counts, strict=True)
    ]
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int32()), pa.array(means, pa.list_(pa.float64()))],
        ["tokens_used", "embedding"],
    )
