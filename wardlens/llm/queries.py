"""Predefined corpus queries. Each takes a SparkSession and the folder containing ``documents.parquet``."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.collocations import mine_collocations
from wardlens.llm.expressions import WORD, find_matches, or_empty
from wardlens.llm.infilling import fill_in_middle, restore_text
from wardlens.llm.line_chunks import remove_repeated_chunks
from wardlens.llm.mixing import plan_mix, cyclic_weights
from wardlens.llm.near_duplicates import cluster_near_duplicates
from wardlens.llm.packing import pack_documents
from wardlens.llm.quality import LINE_RULES, evaluate_quality
from wardlens.llm.secret_scan import BASE_RULES, format_spans, scan_secrets
from wardlens.llm.sharding import assign_shards, rendezvous_shard
from wardlens.llm.substrings import remove_repeated_windows
from wardlens.llm.suffix_dedup import remove_repeated_bytes
from wardlens.llm.thrift import materialize
from wardlens.llm.tokenization import TextEncoder

MIX_CONFIG = {"weights": cyclic_weights(5, 2, 1), "volume": 1.5, "max_epochs": 2}
REPEATED_WINDOW = 35
SHARDS = 24
RECORD_OVERHEAD = 8
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus from ``documents.parquet`` in ``folder``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def default_encoder(folder: str | None = None) -> TextEncoder:
    """Load the tokenizer used for packing from ``folder``, falling back to ``$TOKENIZER_DIR``."""
    return TextEncoder(
        Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), by_word=True
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled per document, with cyclic source weights 5, 2, 1 and a budget of 150% of the corpus."""
    plan_df = plan_mix(read_documents(spark, folder), **MIX_CONFIG)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 35-word windows and return each document's removed word count and a digest of the rest."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    kept_sha256 = F.sha2(F.concat_ws(" ", find_matches("clean_text", WORD)), 256).alias(
        "kept_sha256"
    )
    return remove_repeated_windows(docs, REPEATED_WINDOW).select(
        "doc_id", "n_words", "n_removed", kept_sha256
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, filter result and number of lines removed by each rule."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    removal_cols = ["lost_chars", *(f"n_{rule}_lines" for rule in LINE_RULES)]
    quality_df = evaluate_quality(read_documents(spark, folder))
    return quality_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", *removal_cols
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        read_documents(spark, folder), default_encoder(), END_OF_DOCUMENT
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def rendezvous_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's placement among 24 equally weighted shards, and its shard after scaling to 25."""
    text_bytes = or_empty("text").cast("binary")
    records = read_documents(spark, folder).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = rendezvous_shard(F.col("doc_id"), [1] * (SHARDS + 1))
    return assign_shards(records, [1] * SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the plaintext matches of the base rules."""
    base_kinds = [rule.kind for rule in BASE_RULES]
    base_findings = F.filter(
        "secrets",
        lambda secret: secret["kind"].isin(base_kinds)
        & (F.size(secret["encodings"]) == 0),
    )
    counts = (
        (F.size(base_findings) - F.size(F.array_remove(base_findings["kind"], kind)))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in base_kinds
    )
    return scan_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *counts,
        F.sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(read_documents(spark, folder)).select(
        "doc_id", "class_id", "class_size"
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the chunks of lines that occur earlier in the corpus."""
    deduped_df = remove_repeated_chunks(read_documents(spark, folder))
    return deduped_df.select(
        "doc_id", "n_lines", "n_removed_lines", "n_removed_chunks", "clean_text"
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations per language among two- to five-word phrases occurring at least 100 times."""
    return mine_collocations(read_documents(spark, folder))


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier and return each document's removed byte count and a digest of the rest."""
    deduped_df = remove_repeated_bytes(
        read_documents(spark, folder).select("doc_id", "text")
    )
    n_spans = F.size("removed").cast("long").alias("n_spans")
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle format and split sizes, with digests of the output and restored text."""
    digests = fill_in_middle(read_documents(spark, folder)).select(
        "doc_id",
        F.length(or_empty("text")).cast("long").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )
    return materialize(spark, lambda: digests, "infilling-digests")
