"""Entity negation detection, using cues whose scope extends to the end of the clause (Chapman et al., 2001)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.text import TOKEN, lower_case
from wardlens.notes.corpus import (
    partition_by_note,
    repartition_like_notes,
    pool_findings,
)
from wardlens.notes.entities import extract_rule_entities
from wardlens.operators.joins import lookup_join, with_accurate_size_stats
from wardlens.sources.hospital import filter_by_kind

STOP_MARKS = ".!?;"
STOP_WORD = "but"

# Matches a token or scope-terminating punctuation mark, with its leading separator characters.
_TOKEN_OR_STOP_PATTERN = rf"\G[^\p{{L}}\p{{Nd}}{STOP_MARKS}]*+({TOKEN}|[{STOP_MARKS}])"


def detect_negation(notes: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return ``extract_rule_entities`` rows with a ``negated`` flag and the nearest preceding in-scope ``cue``."""
    entities = extract_rule_entities(notes, lexicon)
    entity_rows = entities.select(
        "note_id",
        F.col("start_offset").alias("offset"),
        F.lit(None).alias("marker"),
        F.struct(*entities.drop("note_id").columns).alias("entity"),
    )
    markers = _find_scope_markers(partition_by_note(notes), lexicon).withColumn(
        "entity", F.lit(None)
    )
    note_window = Window.partitionBy("note_id").orderBy("offset", F.isnull("marker"))
    cue = F.last("marker", ignorenulls=True).over(
        note_window.rowsBetween(Window.unboundedPreceding, 0)
    )["cue"]
    return (
        repartition_like_notes(pool_findings(entity_rows, markers), notes)
        .withColumn("cue", cue)
        .filter(F.isnotnull("entity"))
        .select("note_id", "entity.*", F.isnotnull("cue").alias("negated"), "cue")
    )


def _find_scope_markers(corpus: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the end ``offset`` of each cue and scope terminator. ``marker.cue`` is null for terminators."""
    token_arrays = (
        F.regexp_extract_all("text", F.lit(_TOKEN_OR_STOP_PATTERN), group).alias(name)
        for group, name in enumerate(["piece", "word"])
    )
    cumulative_window = (
        Window.partitionBy("note_id")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    tokens = corpus.select("note_id", F.posexplode(F.arrays_zip(*token_arrays))).select(
        "note_id",
        F.sum(F.length("col.piece")).over(cumulative_window).alias("offset"),
        lower_case("col.word").alias("phrase"),
    )
    cues = (
        filter_by_kind(lexicon, "negator")
        .select("phrase", F.col("phrase").alias("cue"))
        .distinct()
    )
    return (
        lookup_join(
            tokens,
            with_accurate_size_stats(cues),
            ["phrase"],
            "left",
            sample_by="note_id",
        )
        .filter(F.isnotnull("cue") | F.col("phrase").isin(STOP_WORD, *STOP_MARKS))
        .select("note_id", "offset", F.struct("cue").alias("marker"))
    )
