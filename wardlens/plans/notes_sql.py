"""DuckDB reference SQL used to test the queries in ``plans.notes``."""

TOKEN = r"(?:\p{L}|\p{Nd}+(?:\.\p{Nd}+)*)+"

_TOKENS = f"regexp_extract_all(lower(text), '{TOKEN}')"

FIRST_NOTES = """
SELECT row_number() OVER (ORDER BY note_id)::INT AS "position", note_id, lower(text) AS text
FROM noteevents ORDER BY note_id LIMIT 5
"""

TOKENIZE = f"SELECT note_id, {_TOKENS} AS tokens, len(tokens)::INT AS token_count FROM noteevents"


def _pattern_matches_sql(kind: str, text_expr: str, flags: str) -> str:
    """Build SQL that finds regex matches, deriving their offsets from the gaps left by splitting on the pattern."""
    return f"""
    SELECT note_id, entry_id, label, found AS text,
           sum(length(gap) + length(found)) OVER (PARTITION BY note_id, entry_id ORDER BY nth)::INT
               AS end_offset,
           (end_offset - length(found))::INT AS start_offset
    FROM (
        SELECT note_id, entry_id, label, unnest(matches) AS found, unnest(gaps) AS gap,
               generate_subscripts(gaps, 1) AS nth
        FROM (
            SELECT note_id, entry_id, label,
                   regexp_extract_all({text_expr}, '{flags}' || phrase) AS matches,
                   regexp_split_to_array({text_expr}, '{flags}' || phrase) AS gaps
            FROM noteevents JOIN lexicon ON kind = '{kind}'
        )
    )
    WHERE found IS NOT NULL
    """


def _phrase_matches_sql(kind: str) -> str:
    """Build SQL that matches a phrase where all its tokens occur at their expected offsets from one start token."""
    return rf"""
    WITH pieces AS (
        SELECT note_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
        FROM (
            SELECT note_id, regexp_extract_all(text, '[^\p{{L}}\p{{Nd}}]*{TOKEN}') AS parts
            FROM noteevents
        )
    ),
    words AS (
        SELECT note_id, place, lower(regexp_extract(piece, '{TOKEN}')) AS word,
               sum(length(piece)) OVER (PARTITION BY note_id ORDER BY place) AS ends_at
        FROM pieces
    ),
    entries AS (
        SELECT entry_id, label, regexp_extract_all(lower(phrase), '{TOKEN}') AS spelled
        FROM lexicon WHERE kind = '{kind}'
        QUALIFY row_number() OVER (PARTITION BY spelled ORDER BY entry_id) = 1
    )
    SELECT note_id, entry_id, label, spelled, (place - nth + 1)::INT AS first_token,
           min(ends_at - length(word))::INT AS start_offset, max(ends_at)::INT AS end_offset
    FROM words
    JOIN (SELECT *, unnest(spelled) AS word, generate_subscripts(spelled, 1) AS nth FROM entries)
         USING (word)
    GROUP BY note_id, entry_id, label, spelled, first_token HAVING count(*) = len(spelled)
    """


_TERMS = f"""
WITH found AS ({_phrase_matches_sql("term")})
FROM found own ANTI JOIN found other
  ON own.note_id = other.note_id
 AND other.start_offset < own.end_offset AND own.start_offset < other.end_offset
 AND (-len(other.spelled), other.first_token) < (-len(own.spelled), own.first_token)
"""
_ORIGINAL_SPAN_TEXT = (
    "substring(noteevents.text, start_offset + 1, end_offset - start_offset)"
)

GENERAL_ENTITIES = f"""
SELECT note_id,
       row_number() OVER (PARTITION BY note_id ORDER BY start_offset, entry_id)::INT AS "position",
       text, label
FROM ({_pattern_matches_sql("pattern", "lower(text)", "")})
"""

TERM_ENTITIES = f"""
SELECT note_id, first_token, array_to_string(spelled, ' ') AS text, label FROM ({_TERMS})
"""

ENTITY_SPANS = f"""
SELECT note_id, 'pattern' AS extractor, entry_id, start_offset, end_offset, text, label
FROM ({_pattern_matches_sql("pattern", "text", "(?i)")})
UNION ALL
SELECT note_id, 'term', entry_id, start_offset, end_offset, {_ORIGINAL_SPAN_TEXT}, label
FROM ({_TERMS}) JOIN noteevents USING (note_id)
"""

RULE_ENTITIES = f"""
WITH found AS (
    SELECT note_id, start_offset, end_offset, text, label, entry_id
    FROM ({_pattern_matches_sql("rule_pattern", "text", "(?i)")})
    UNION ALL
    SELECT note_id, start_offset, end_offset, {_ORIGINAL_SPAN_TEXT}, label, entry_id
    FROM ({_phrase_matches_sql("rule_phrase")}) JOIN noteevents USING (note_id)
)
SELECT own.* EXCLUDE (entry_id) FROM found own ANTI JOIN found other
  ON own.note_id = other.note_id
 AND other.start_offset < own.end_offset AND own.start_offset < other.end_offset
 AND (-length(other.text), other.start_offset, other.entry_id)
   < (-length(own.text), own.start_offset, own.entry_id)
"""

COMPARE_ENTITIES = f"""
SELECT note_id, coalesce(general, []) AS general, coalesce(terms, []) AS terms
FROM noteevents
LEFT JOIN (
    SELECT note_id, list(struct_pack(text, label) ORDER BY "position") AS general
    FROM ({GENERAL_ENTITIES}) GROUP BY note_id
) USING (note_id)
LEFT JOIN (
    SELECT note_id, list(struct_pack(text, label) ORDER BY first_token) AS terms
    FROM ({TERM_ENTITIES}) GROUP BY note_id
) USING (note_id)
"""

COUNT_MENTIONS = f"""
SELECT note_id, (count(*) FILTER (terms.text = 'hypotension'))::INT AS hypotension_mentions
FROM noteevents LEFT JOIN ({TERM_ENTITIES}) terms USING (note_id) GROUP BY note_id
"""

NOTE_SENTIMENT = rf"""
WITH words AS (
    SELECT note_id, mixed, unnest(tokens) AS word, unnest(originals) AS written,
           generate_subscripts(tokens, 1) AS place, list_position(tokens, 'but') AS turn
    FROM (
        SELECT note_id, {_TOKENS} AS tokens, regexp_extract_all(text, '{TOKEN}') AS originals,
               regexp_matches(text, '\p{{Ll}}') AS mixed
        FROM noteevents
    )
),
scored AS (
    SELECT note_id,
           (v.weight + sign(v.weight) * (
               coalesce(sum(b.weight) OVER previous, 0)
               + if(mixed AND written = upper(written) AND written <> word, 0.733, 0)
           ))
           * if(count(n.phrase) OVER previous > 0, -0.74, 1)
           * CASE WHEN place < turn THEN 0.5 WHEN place > turn THEN 1.5 ELSE 1 END AS score
    FROM words
    LEFT JOIN lexicon v ON v.kind = 'valence' AND v.phrase = word
    LEFT JOIN lexicon b ON b.kind = 'booster' AND b.phrase = word
    LEFT JOIN lexicon n ON n.kind = 'negator' AND n.phrase = word
    WINDOW previous AS (PARTITION BY note_id ORDER BY place ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
),
sums AS (
    SELECT note_id, coalesce(total, 0) AS plain,
           plain + sign(plain) * 0.292 * least(len(regexp_extract_all(text, '!')), 4) AS s
    FROM noteevents
    LEFT JOIN (SELECT note_id, round(sum(score), 9) AS total FROM scored GROUP BY ALL) USING (note_id)
    WHERE text IS NOT NULL
)
SELECT note_id, s / sqrt(s * s + 15) AS sentiment_score,
       CASE WHEN abs(sentiment_score) < 0.05 THEN 'Neutral'
            WHEN s > 0 THEN 'Positive' ELSE 'Negative' END AS sentiment
FROM sums
"""

NOTE_SIGNALS = f"""
SELECT note_id, subject_id, hadm_id, sentiment_score, sentiment, hypotension_mentions
FROM noteevents JOIN ({NOTE_SENTIMENT}) USING (note_id) JOIN ({COUNT_MENTIONS}) USING (note_id)
"""

ADMISSION_NOTE_SIGNALS = f"""
SELECT hadm_id, hospital_expire_flag, count(note_id) AS note_count,
       avg(sentiment_score) AS mean_sentiment,
       count(*) FILTER (sentiment = 'Negative') AS negative_notes,
       coalesce(sum(hypotension_mentions), 0)::BIGINT AS hypotension_mentions
FROM admissions LEFT JOIN ({NOTE_SIGNALS}) USING (hadm_id) GROUP BY hadm_id, hospital_expire_flag
"""
