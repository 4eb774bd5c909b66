"""Run the full text analysis for one diagnosis code, using only its note extract and the lexicon."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.cohorts import SEPSIS_CODE
from wardlens.embeddings.pooling import note_embeddings
from wardlens.embeddings.tsne import with_map_coordinates
from wardlens.embeddings.words import word_vectors
from wardlens.jobs.cohort_extract import load_extracts
from wardlens.jobs.note_annotation import annotation_counts
from wardlens.notes.entities import annotate
from wardlens.notes.sentiment import score_note_sentiment
from wardlens.session import run_concurrently
from wardlens.sources.storage import build_partition_path, write_tables

TEXT_EXTRACTS = ("noteevents",)


def run_text_analysis(
    spark: SparkSession,
    extracts_folder: str,
    lexicon: DataFrame,
    output_folder: str,
    code: str = SEPSIS_CODE,
) -> dict[str, DataFrame]:
    """Write six tables under ``code=<code>``, overwriting earlier output for that code.

    The tables are ``annotated_notes``, ``note_sentiment``, ``word_vectors``, document-level ``note_embeddings``,
    and the t-SNE projections of those stored vectors, ``word_map`` and ``note_map``.
    """
    notes = load_extracts(
        spark, extracts_folder, code, TEXT_EXTRACTS
    ).noteevents.select("note_id", "text")
    write = partial(
        write_tables, folder=build_partition_path(output_folder, "code", code)
    )

    def annotate_and_score() -> dict[str, DataFrame]:
        return write(
            {
                "annotated_notes": annotate(notes, lexicon),
                "note_sentiment": score_note_sentiment(notes, lexicon),
            }
        )

    def embed_words() -> dict[str, DataFrame]:
        written = write({"word_vectors": word_vectors(notes)})
        projected = with_map_coordinates(written["word_vectors"], "rank", "vector")
        return written | write(
            {"word_map": projected.select("word", "labelled", "vector", "x", "y")}
        )

    def embed_notes() -> dict[str, DataFrame]:
        written = write({"note_embeddings": note_embeddings(notes, lexicon)})
        projected = with_map_coordinates(
            written["note_embeddings"], "note_id", "embedding"
        )
        return written | write({"note_map": projected.select("note_id", "x", "y")})

    results = run_concurrently(
        spark, lambda step: step(), [annotate_and_score, embed_words, embed_notes]
    )
    return {name: table for tables in results for name, table in tables.items()}


def combine_text_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per note and per vocabulary word, with its metrics and t-SNE coordinates within its ``kind``."""
    notes = annotation_counts(results["annotated_notes"])
    for name, columns in {
        "note_sentiment": ["sentiment_score"],
        "note_embeddings": ["embedding"],
    }.items():
        notes = notes.join(results[name].select("note_id", *columns), "note_id", "left")
    words = (
        results["word_vectors"]
        .select("word", "frequency")
        .join(results["word_map"], "word")
    )

    def to_item_rows(kind: str, df: DataFrame) -> DataFrame:
        id_col, *value_cols = df.columns
        return df.select(
            F.lit(kind).alias("kind"),
            F.col(id_col).cast("string").alias("item"),
            *value_cols
        )

    note_items = to_item_rows(
        "note", notes.join(results["note_map"], "note_id", "left")
    )
    combined = note_items.unionByName(
        to_item_rows("word", words), allowMissingColumns=True
    )
    return combined.select(*combined.drop("x", "y").columns, "x", "y")
