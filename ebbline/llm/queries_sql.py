"""DuckDB reference implementations for the parts of the corpus queries that can be expressed in SQL."""

TEXTS_WITHOUT_BOILERPLATE = """
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, source, text FROM documents),
lines AS (
    SELECT row_no, source, line, place, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM numbered, unnest(string_split(text, chr(10))) WITH ORDINALITY AS parts(line, place)
),
widespread AS (
    SELECT trimmed, true AS is_boilerplate FROM lines WHERE trimmed != ''
    GROUP BY trimmed HAVING count(DISTINCT source) >= 10
),
cleaned AS (
    SELECT row_no, count(is_boilerplate) AS n_lines_removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_boilerplate IS NULL), '') AS text
    FROM lines LEFT JOIN widespread USING (trimmed) GROUP BY row_no
)
SELECT doc_id, coalesce(n_lines_removed, 0) AS n_lines_removed, cleaned.text
FROM numbered LEFT JOIN cleaned USING (row_no)
"""

# CRC-32 of the id's decimal string, computed bit by bit.
_ID_CHECKSUM = """
xor(4294967295, list_reduce(
    flatten([[(ascii(digit)::BIGINT >> bit) & 1 FOR bit IN range(8)] FOR digit IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, bit: xor(crc >> 1, 3988292384 * (xor(crc, bit) & 1)), 4294967295))
"""

# The columns of ``class_model_scores`` that do not depend on the word classes.
UNIGRAM_SCORES = rf"""
WITH lowered AS (
    SELECT doc_id, {_ID_CHECKSUM} % 10 = 0 AS held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' end')) AS token
    FROM lowered
),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(n)::BIGINT AS train_tokens, count(*) AS distinct_tokens FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
       sum(log10((coalesce(n, 0) + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (distinct_tokens + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, train_tokens
"""
