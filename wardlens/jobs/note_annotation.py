"""Resumable jobs that write annotations, entities or embeddings for every note.

Each note is written exactly once. A rerun processes only the missing notes, whether the previous
run was interrupted or new notes have arrived. Use a new output folder when the lexicon or model
changes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.jobs.resume import process_incrementally
from wardlens.notes.corpus import ensure_parallelism
from wardlens.notes.entities import HYPOTENSION, annotate, get_mentions_column_name
from wardlens.notes.pretrained import (
    Encoder,
    EntityModel,
    compute_encoder_embeddings,
    extract_model_entities,
)

NOTES_PER_PART = 100_000_000
NOTES_PER_MODEL_PART = 5_000_000


def annotate_notes(
    notes: DataFrame,
    lexicon: DataFrame,
    output_folder: str,
    notes_per_part: int = NOTES_PER_PART,
) -> DataFrame:
    """Write each note's text, tokens, entities and mention count to ``annotated_notes``."""
    return _process_and_store_notes(
        notes,
        lambda part: annotate(part, lexicon),
        f"{output_folder}/annotated_notes",
        notes_per_part,
    )


def store_model_entities(
    notes: DataFrame,
    load_model: Callable[[], EntityModel],
    output_folder: str,
    notes_per_part: int = NOTES_PER_MODEL_PART,
) -> DataFrame:
    """Extract entities from each note with a pretrained model and write them to ``model_entities``."""

    def extract_entities(part: DataFrame) -> DataFrame:
        return extract_model_entities(ensure_parallelism(part), load_model)

    return _process_and_store_notes(
        notes, extract_entities, f"{output_folder}/model_entities", notes_per_part
    )


def store_encoder_embeddings(
    notes: DataFrame,
    load_encoder: Callable[[], Encoder],
    output_folder: str,
    notes_per_part: int = NOTES_PER_MODEL_PART,
) -> DataFrame:
    """Embed each note with a pretrained encoder and write the results to ``encoder_embeddings``."""

    def embed(part: DataFrame) -> DataFrame:
        return compute_encoder_embeddings(ensure_parallelism(part), load_encoder)

    return _process_and_store_notes(
        notes, embed, f"{output_folder}/encoder_embeddings", notes_per_part
    )


def _process_and_store_notes(
    notes: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table_path: str,
    notes_per_part: int,
) -> DataFrame:
    return process_incrementally(
        notes.select("note_id", "text"),
        ["note_id"],
        transform,
        table_path,
        notes_per_part,
    )


def annotation_counts(annotated: DataFrame) -> DataFrame:
    """Return token, entity and mention counts per note. The token count is null for a note without text."""
    prefix_by_column = {
        "tokens": "token",
        "general": "general",
        "terms": "term",
        "rules": "rule",
    }
    count_cols = (
        F.array_size(column).alias(f"{prefix}_count")
        for column, prefix in prefix_by_column.items()
    )
    return annotated.select(
        "note_id", *count_cols, get_mentions_column_name(HYPOTENSION)
    )
