WITH ranked AS (
    SELECT
        page_id,
        payload,
        max(page_id) OVER equal AS response_id,
        strlen(payload) >= 1000
            AND row_number() OVER (equal ORDER BY page_id DESC NULLS LAST) > 1 AS revisits
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
    WINDOW equal AS (PARTITION BY payload)
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    if(revisits, 'revisit', 'response') AS record_type,
    if(revisits, response_id, NULL) AS refers_to
FROM ranked
