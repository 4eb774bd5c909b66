"""Sentiment and mention count features at the note and admission level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.notes.corpus import partition_by_note, join_findings
from wardlens.notes.entities import (
    HYPOTENSION,
    get_mentions_column_name,
    with_mention_counts,
)
from wardlens.notes.sentiment import score_note_sentiment


def compute_note_signals(
    notes: DataFrame, lexicon: DataFrame, target: str = HYPOTENSION
) -> DataFrame:
    """Return patient and admission IDs, sentiment and ``target`` mentions for notes with non-null text."""
    note_keys = notes.select("note_id", "subject_id", "hadm_id")
    signals = with_mention_counts(
        score_note_sentiment(notes, lexicon), partition_by_note(notes), lexicon, target
    )
    return join_findings(note_keys, signals, "inner")


def compute_admission_signals(
    notes: DataFrame,
    lexicon: DataFrame,
    admissions: DataFrame,
    target: str = HYPOTENSION,
) -> DataFrame:
    """Aggregate note signals per admission and join the outcome. Counts are 0 if there are no notes."""
    mentions_column = get_mentions_column_name(target)
    admission_signals = (
        compute_note_signals(notes.filter(F.isnotnull("hadm_id")), lexicon, target)
        .groupBy("hadm_id")
        .agg(
            F.count("*").alias("note_count"),
            F.avg("sentiment_score").alias("mean_sentiment"),
            F.count_if(F.col("sentiment") == "Negative").alias("negative_notes"),
            F.sum(mentions_column).alias(mentions_column),
        )
    )
    outcomes = admissions.select("hadm_id", "hospital_expire_flag")
    return outcomes.join(admission_signals, "hadm_id", "left").fillna(
        0, ["note_count", "negative_notes", mentions_column]
    )
