WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || substr(bits, 5 * i + 1, 5))::INT + 1, 1)
        FOR i IN range(32)], '') AS payload_digest,
    if(page_id = response, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to
FROM payloads
