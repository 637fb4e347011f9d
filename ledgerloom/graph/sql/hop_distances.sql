WITH RECURSIVE walk (origin, vid, hops) AS (
    SELECT address, 'addr:' || address, 0 FROM address_requests
    UNION
    SELECT origin, to_vid, hops + 1 FROM walk JOIN graph_hops ON from_vid = vid WHERE hops < 6
)
SELECT request_id, min(hops) AS hops
FROM address_requests LEFT JOIN walk ON origin = address AND vid = 'addr:' || to_address
WHERE address IS NOT NULL AND to_address IS NOT NULL
GROUP BY request_id
