"""DuckDB equivalents of the corpus queries, limited to the columns that can be expressed in SQL."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

SUBSTRING_DEDUP = f"""
WITH split AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_WORDS_EXPR} AS words FROM documents),
placed AS MATERIALIZED (
    SELECT doc, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
windows AS (
    SELECT doc, place, string_agg(word, ' ') OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
    FROM placed QUALIFY place + 34 <= n_words
),
repeats AS (SELECT doc, place, true AS repeated FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1),
uncovered AS (
    SELECT doc, place, word FROM placed LEFT JOIN repeats USING (doc, place)
    QUALIFY count(repeated) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) = 0
),
kept AS (SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest FROM uncovered GROUP BY doc)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc)
"""

QUALITY_MEASURES = rf"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS content, {_WORDS_EXPR} AS words,
           [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS MATERIALIZED (
    SELECT doc, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
windows AS (
    SELECT doc, place, string_agg(word, ' ') OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS passage
    FROM placed QUALIFY place + 4 <= n_words
),
repeats AS (SELECT doc, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc, passage) > 1),
covered AS (
    SELECT doc, count(DISTINCT place) AS n_covered
    FROM (SELECT doc, unnest(range(place, place + 5)) AS place FROM repeats) GROUP BY doc
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc)
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
split AS MATERIALIZED (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
totals AS (SELECT lang, sum(len(words)) AS n FROM split GROUP BY lang),
starts AS (
    SELECT lang, words, size, unnest(range(1, len(words) - size + 2)) AS at_word FROM split, range(1, 6) sizes(size)
),
counts AS MATERIALIZED (
    SELECT lang, array_to_string(words[at_word : at_word + size - 1], ' ') AS phrase, size, count(*) AS f
    FROM starts GROUP BY ALL HAVING f >= 100
),
candidates AS MATERIALIZED (SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size > 1),
cuts AS (
    SELECT lang, phrase, words, f AS a, unnest(range(1, size)) AS cut FROM candidates own
    WHERE NOT EXISTS (
        FROM candidates longer
        WHERE longer.lang = own.lang AND longer.size > own.size AND longer.f >= own.f
          AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' '))
),
scored AS (
    SELECT cuts.lang, cuts.phrase, a, head.f AS l, rest.f AS r, n::BIGINT AS n,
           ((1000 * n * a) // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts JOIN totals USING (lang)
    JOIN counts head ON head.lang = cuts.lang AND head.phrase = array_to_string(words[:cut], ' ')
    JOIN counts rest ON rest.lang = cuts.lang AND rest.phrase = array_to_string(words[cut + 1 :], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""

INFILLING_EXAMPLES = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS content, length(content) AS n,
           [('0x' || sha256(concat('1:', doc_id))[8 * k + 1 : 8 * k + 8])::BIGINT FOR k IN range(4)] AS h
    FROM documents
),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           CASE WHEN n = 0 OR regexp_matches(content, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
           '<P>' || left(content, low) AS head,
           '<M>' || substr(content, low + 1, high - low) AS middle,
           '<S>' || substr(content, high + 1) AS tail
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, low) AS prefix_chars, high - prefix_chars AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN head || tail || middle WHEN 'spm' THEN tail || head || middle
              ELSE content END) AS output_sha256,
       sha256(content) AS restored_sha256
FROM cut
"""
