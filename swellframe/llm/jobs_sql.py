"""DuckDB reference queries for the jobs in `jobs` that can be expressed in SQL."""

EXACT_COPIES = r"""
SELECT doc_id, first(doc_id) OVER (PARTITION BY body ORDER BY length(coalesce(text, '')) DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY body) AS group_size, doc_id = keep_id AS kept, sha256(body) AS text_sha256
FROM (SELECT doc_id, text, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body FROM documents)"""
