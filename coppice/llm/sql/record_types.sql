-- Which pages are stored in full, and which as revisits of the first page with their payload.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page,
           payload_bytes >= 100 AND page_id IS DISTINCT FROM first_page AS revisits
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(revisits, 'revisit', 'response') AS record_type, if(revisits, first_page, NULL) AS refers_to
FROM payloads
