"""DuckDB reference queries for testing the corpus jobs with their default settings."""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE
split AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (
    SELECT doc, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
),
runs AS (
    SELECT doc, n_words, place, string_agg(word, ' ') OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM placed
),
shingles AS (SELECT DISTINCT doc, shingle FROM runs WHERE place <= greatest(n_words - 4, 1)),
sizes AS (
    SELECT doc, doc_id, count(shingle) AS n_shingles
    FROM split LEFT JOIN shingles USING (doc)
    GROUP BY doc, doc_id
),
shared AS (
    SELECT a.doc AS one, b.doc AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY one, other
),
links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc = one JOIN sizes b ON b.doc = other
    WHERE 100 * n_shared >= 80 * (a.n_shingles + b.n_shingles - n_shared)
),
reached AS (
    SELECT doc, doc_id AS reached_id FROM sizes
    UNION
    SELECT other, reached_id FROM reached JOIN links ON one = doc
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id
FROM sizes JOIN reached USING (doc)
GROUP BY doc, doc_id, n_shingles
"""
