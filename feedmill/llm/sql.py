"""DuckDB equivalents of the corpus queries that can be expressed in SQL, run against views named after the tables."""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT doc_id, source, position, line, trim(line, e' \t\r\f' || chr(11)) AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
),
shared AS (
    SELECT content, true AS is_shared FROM lines WHERE content != ''
    GROUP BY content HAVING count(DISTINCT [source]) >= 5
),
edits AS (
    SELECT doc_id, count(is_shared) AS removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (is_shared IS NULL), '') AS text
    FROM lines LEFT JOIN shared USING (content) GROUP BY doc_id
)
SELECT doc_id, edits.text, coalesce(removed_lines, 0) AS removed_lines FROM documents LEFT JOIN edits USING (doc_id)
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id, list_inner_product(asked.vector, found.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS found ON asked.vec_id != found.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""
