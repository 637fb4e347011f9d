WITH RECURSIVE walk (address, vid, hops) AS (
    SELECT address, 'addr:' || address, 0 FROM address_requests
    UNION
    SELECT address, to_vid, hops + 1 FROM walk JOIN graph_hops ON from_vid = vid WHERE hops < 3
)
SELECT address, vid AS neighbor_vid, min(hops) AS hops FROM walk GROUP BY ALL HAVING min(hops) > 0
