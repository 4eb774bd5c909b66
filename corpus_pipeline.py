"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages
except the last return their input columns. Extra columns pass through unchanged regardless of
their names, texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.expressions import WORD
from wardlens.llm.frames import PassthroughFrame
from wardlens.llm.line_chunks import remove_repeated_chunks
from wardlens.llm.mixing import mix_sources
from wardlens.llm.near_duplicates import drop_near_duplicates
from wardlens.llm.packing import assemble_sequences, pack_documents
from wardlens.llm.quality import evaluate_quality
from wardlens.llm.queries import (
    END_OF_DOCUMENT,
    MIX_CONFIG,
    default_encoder,
    read_documents,
)
from wardlens.llm.thrift import materialize
from wardlens.session import build_session
from wardlens.sources.storage import write_table


def _apply_clean_text(
    passthrough: PassthroughFrame, cleaned_df: DataFrame
) -> DataFrame:
    replacements = {
        "text": F.col("clean_text"),
        "n_chars": F.length("clean_text").cast("long"),
    }
    return passthrough.restore(cleaned_df.withColumns(replacements))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and empty ones, and remove failing lines from the rest.

    Rows are evaluated independently, so null ids and duplicate rows pass through.
    """
    passthrough = PassthroughFrame(docs, "text", "n_chars")
    return _apply_clean_text(
        passthrough, evaluate_quality(passthrough.rows).filter("kept")
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and drop documents that lose all their words.

    Null and empty texts are kept. Null ids sort last, and among identical rows one counts as the first occurrence.
    """
    passthrough = PassthroughFrame(docs, "doc_id", "text", "n_chars")
    should_keep = (F.col("n_removed_lines") == 0) | F.col("clean_text").rlike(WORD)
    return _apply_clean_text(
        passthrough, remove_repeated_chunks(passthrough.rows).filter(should_keep)
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of exact and near duplicates.

    Null and empty texts form one group. Null ids sort last, and identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size. Upsampled copies keep their id.

    A null source is its own group, a null text has zero words, and every row is sampled, including duplicates.
    """
    return mix_sources(docs, **MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed segment, with its token ids and their checksum. Duplicates are packed too.

    A null or empty text yields only the end-of-document token. Null ids are kept, and other columns are dropped.
    """
    segments_df = pack_documents(docs, default_encoder(), END_OF_DOCUMENT)
    return segments_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_near_copies),
    ("source_mix", mix),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output stays in shared storage until the next is written."""

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_documents(spark, sf_dir)
        *upstream_stages, (name, stage_fn) = stages
        return materialize(
            spark, lambda: stage_fn(spark, run_stages(upstream_stages), sf_dir), name
        )

    return run_stages(STAGES)


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, mix and pack a corpus."
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="the folder in which to store the table 'sequences'"
    )
    args = parser.parse_args()
    sequences = assemble_sequences(run(build_session(), args.corpus))
    print(
        f"Stored {write_table(sequences, args.output, 'sequences').count():,} sequences."
    )


if __name__ == "__main__":
    main()
