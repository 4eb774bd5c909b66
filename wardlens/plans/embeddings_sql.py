"""DuckDB reference SQL for testing the queries in ``plans.embeddings``."""

from wardlens.plans.notes_sql import TOKENIZE

VOCABULARY = f"""
SELECT word, count(*) AS frequency, row_number() OVER (ORDER BY count(*) DESC, word) AS rank,
       rank <= 100 AS labelled
FROM (SELECT unnest(tokens) AS word FROM ({TOKENIZE})) GROUP BY word HAVING count(*) >= 5
"""


def _build_mean_embedding_sql(tokens_expr: str) -> str:
    return f"""
    WITH numbers AS (
        SELECT note_id, unnest(vector)::DOUBLE AS x, generate_subscripts(vector, 1) AS place
        FROM (SELECT note_id, unnest({tokens_expr}) AS phrase FROM ({TOKENIZE}))
        JOIN lexicon USING (phrase)
        WHERE kind = 'vector' AND len(vector) = 32
          AND len(list_filter(vector, lambda v: isfinite(v))) = 32
    ),
    pooled AS (
        SELECT note_id, used, list(x ORDER BY place) AS embedding
        FROM (SELECT note_id, place, count(*) AS used, avg(x) AS x FROM numbers GROUP BY ALL)
        GROUP BY ALL
    )
    SELECT note_id, coalesce(used, 0)::INT AS tokens_used, embedding
    FROM noteevents LEFT JOIN pooled USING (note_id)
    """


NOTE_EMBEDDINGS = _build_mean_embedding_sql("tokens[1:512]")

WHOLE_NOTE_EMBEDDINGS = _build_mean_embedding_sql("tokens")
