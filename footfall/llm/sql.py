"""DuckDB reference queries for tests, covering the corpus logic that plain SQL can express."""

EXACT_DUPLICATES = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM folded WINDOW copies AS (PARTITION BY content)"""

# The deterministic part of the data mix. Each water-filling step caps the sources that would exceed
# their limit at the current level.
MIX_TARGETS = r"""
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
steps(step, level) AS (
    SELECT 0, 0::DOUBLE
    UNION ALL
    SELECT step + 1, sum(source_size * if(level * weight >= 2 * source_size, -0.5, 1.5))::DOUBLE
                     / sum(weight) FILTER (level * weight < 2 * source_size)
    FROM steps, sources GROUP BY step HAVING step <= count(*)
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(level) FROM steps)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""
