"""Lexicon and rule-based sentiment scoring for notes, following VADER (Hutto and Gilbert, 2014)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.numeric import as_column, finite_or_null
from wardlens.functions.text import split_tokens, tokenize
from wardlens.notes.corpus import partition_by_note
from wardlens.operators.joins import lookup_join, with_accurate_size_stats

# Published rule weights, score normalization constant and label threshold.
CONTEXT_TOKENS = 3
CAPITALS_BOOST = 0.733
NEGATION_FACTOR = -0.74
BEFORE_BUT_FACTOR = 0.5
AFTER_BUT_FACTOR = 1.5
EXCLAMATION_BOOST = 0.292
MAX_EXCLAMATIONS = 4
NORMALIZER = 15
LABEL_THRESHOLD = 0.05

_LOWER_CASE_LETTER = r"\p{Ll}"


def classify_sentiment(score: Column | str) -> Column:
    """Label a score ``Positive`` if >= 0.05, ``Negative`` if <= -0.05, otherwise ``Neutral``."""
    score = as_column(score)
    return (
        F.when(score >= LABEL_THRESHOLD, "Positive")
        .when(score <= -LABEL_THRESHOLD, "Negative")
        .when(score.isNotNull(), "Neutral")
    )


def score_note_sentiment(notes: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return a ``sentiment_score`` from -1 to 1 and its label for each note with non-null text.

    A ``valence`` word's base score is its weight. Closely preceding ``booster`` words and all caps
    intensify it, and a closely preceding ``negator`` flips its polarity. The note's first "but"
    shifts weight to the text after it. Exclamation marks increase the magnitude of the sum.
    """
    tokens = _tokenize_with_context(
        partition_by_note(notes).filter(F.isnotnull("text"))
    )
    sentiment_lookup = with_accurate_size_stats(_build_sentiment_lookup(lexicon))
    enriched_tokens = lookup_join(
        tokens, sentiment_lookup, ["token"], "left", sample_by="note_id"
    )
    # Always keep each note's first row so that notes without lexicon matches score 0.
    relevant_tokens = enriched_tokens.filter(
        F.isnotnull("negates") | (F.coalesce("place", F.lit(0)) == 0)
    )
    totals = (
        relevant_tokens.withColumn("value", _score_token())
        .groupBy("note_id", "exclamations")
        .agg(F.round(F.coalesce(F.sum("value"), F.lit(0.0)), 9).alias("total"))
    )
    total = (
        F.col("total") + F.signum("total") * F.col("exclamations") * EXCLAMATION_BOOST
    )
    score = total / F.sqrt(total * total + NORMALIZER)
    return totals.select(
        "note_id",
        score.alias("sentiment_score"),
        classify_sentiment(score).alias("sentiment"),
    )


def _build_sentiment_lookup(lexicon: DataFrame) -> DataFrame:
    kind = F.col("kind")
    weight = F.coalesce(finite_or_null("weight"), F.lit(0.0))
    return (
        lexicon.filter(kind.isin("valence", "booster", "negator"))
        .groupBy(F.col("phrase").alias("token"))
        .agg(
            F.max(F.when(kind == "valence", weight)).alias("valence"),
            F.max(F.when(kind == "booster", weight)).alias("boost"),
            F.bool_or(kind == "negator").alias("negates"),
        )
    )


def _tokenize_with_context(corpus: DataFrame) -> DataFrame:
    # Dotted capital I lowercases to two code points; decompose it to keep both token arrays aligned.
    dotted_i = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"
    cased_text = F.replace("text", F.lit(dotted_i), F.lit("I\N{COMBINING DOT ABOVE}"))
    context_columns = {
        "mixed_case": F.col("text").rlike(_LOWER_CASE_LETTER),
        "exclamations": F.least(
            F.regexp_count("text", F.lit("!")), F.lit(MAX_EXCLAMATIONS)
        ),
        "but": F.nullifzero(F.array_position("token", "but")) - 1,
    }
    token_pairs = F.posexplode_outer(F.arrays_zip("token", "written")).alias(
        "place", "pair"
    )
    return (
        corpus.withColumns(
            {"token": tokenize("text"), "written": split_tokens(cased_text)}
        )
        .withColumns(context_columns)
        .select("note_id", *context_columns, token_pairs)
        .select("note_id", *context_columns, "place", "pair.*")
    )


def _score_token() -> Column:
    lookback_window = (
        Window.partitionBy("note_id").orderBy("place").rangeBetween(-CONTEXT_TOKENS, -1)
    )
    cased_token = F.col("written")
    position = F.col("place")
    is_all_caps = (cased_token != F.col("token")) & ~cased_token.rlike(
        _LOWER_CASE_LETTER
    )
    boost = F.coalesce(F.sum("boost").over(lookback_window), F.lit(0.0))
    emphasis = F.when(is_all_caps & F.col("mixed_case"), CAPITALS_BOOST).otherwise(0.0)
    negation = F.when(
        F.bool_or("negates").over(lookback_window), NEGATION_FACTOR
    ).otherwise(1.0)
    contrast = (
        F.when(position < F.col("but"), BEFORE_BUT_FACTOR)
        .when(position > F.col("but"), AFTER_BUT_FACTOR)
        .otherwise(1.0)
    )
    return (
        (F.col("valence") + F.signum("valence") * (boost + emphasis))
        * negation
        * contrast
    )
