"""DuckDB queries for the corpus jobs, or parts of jobs, that can be expressed in SQL."""

EXACT_COPIES = """
WITH normalised AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER equals AS keep_id,
       count(*) OVER equals AS group_size,
       doc_id = max(doc_id) OVER equals AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW equals AS (PARTITION BY content)
"""

SOURCE_SIZES = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
)
SELECT doc_id, size, CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size FROM sized
"""
