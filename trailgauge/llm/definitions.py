"""DuckDB reference SQL for the predefined corpus queries that can be fully expressed in SQL."""

ARCHIVED_CAPTURES_SQL = """
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY payload_digest), page_id) AS original
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(original = page_id, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to,
       'GET /' || coalesce(regexp_extract(url, '^[^#]*?://[^/#]*/([^#]*)', 1), '') || ' HTTP/1.1' AS request_line
FROM originals
"""
