WITH captures AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS digest,
           row_number() OVER copies AS place, first_value(page_id) OVER copies AS first_page
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
    WINDOW copies AS (PARTITION BY payload ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(digest, 1 + digit // 8 * 10, 10))::BIGINT >> (35 - digit % 8 * 5)) & 31)
           ] FOR digit IN range(32)
       ], '') AS payload_digest,
       IF(place = 1, 'response', 'revisit') AS record_type,
       IF(place = 1, NULL, first_page) AS refers_to,
       true AS intact
FROM captures
