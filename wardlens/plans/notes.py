"""Queries on the text of clinical notes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions import text
from wardlens.notes import entities, negation, sentiment, signals
from wardlens.operators.summaries import first_rows
from wardlens.sources.hospital import Hospital


def first_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five notes, lowercased as in the text processing jobs."""
    notes = Hospital(spark, folder).noteevents.select("note_id", "text")
    return first_rows(notes, ["note_id"], 5, "position").withColumn(
        "text", text.lower_case("text")
    )


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ordered lowercase tokens and token count for each note."""
    notes = Hospital(spark, folder).noteevents
    tokens = notes.select("note_id", text.tokenize("text").alias("tokens"))
    return tokens.withColumn("token_count", F.array_size("tokens"))


def general_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Extract dates, times, quantities, names and other general entities from each note."""
    hospital = Hospital(spark, folder)
    return entities.extract_general_entities(hospital.noteevents, hospital.lexicon)


def term_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Extract biomedical terms from each note."""
    hospital = Hospital(spark, folder)
    return entities.extract_term_entities(hospital.noteevents, hospital.lexicon)


def entity_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the character offsets of general and biomedical entities in the original notes."""
    hospital = Hospital(spark, folder)
    return entities.extract_entity_spans(hospital.noteevents, hospital.lexicon)


def compare_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the general and biomedical extractors' entities side by side for each note."""
    hospital = Hospital(spark, folder)
    return entities.compare_entities(hospital.noteevents, hospital.lexicon)


def rule_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Extract problems, treatments and tests from the original notes using lexicon rules."""
    hospital = Hospital(spark, folder)
    return entities.extract_rule_entities(hospital.noteevents, hospital.lexicon)


def entity_negation(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each problem, treatment and test mentioned in the notes is negated."""
    hospital = Hospital(spark, folder)
    return negation.detect_negation(hospital.noteevents, hospital.lexicon)


def count_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Count hypotension mentions in each note."""
    hospital = Hospital(spark, folder)
    return entities.count_mentions(hospital.noteevents, hospital.lexicon)


def note_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sentiment score and label for each note."""
    hospital = Hospital(spark, folder)
    return sentiment.score_note_sentiment(hospital.noteevents, hospital.lexicon)


def admission_note_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate note sentiment and hypotension mentions per admission, along with its outcome."""
    hospital = Hospital(spark, folder)
    return signals.compute_admission_signals(
        hospital.noteevents, hospital.lexicon, hospital.admissions
    )
