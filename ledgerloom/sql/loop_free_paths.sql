WITH RECURSIVE walk (request_id, goal, vid, vids) AS (
    SELECT request_id, 'addr:' || to_address, 'addr:' || address, ['addr:' || address]
    FROM address_requests WHERE address <> to_address
    UNION ALL
    SELECT request_id, goal, to_vid, list_concat(vids, [tx_vid, to_vid])
    FROM walk JOIN graph_hops ON from_vid = vid
    WHERE vid <> goal AND (len(vids) < 5 OR to_vid = goal) AND NOT list_has_any(vids, [tx_vid, to_vid])
)
SELECT request_id, vids, array_to_string(vids, '>') AS path, CAST(len(vids) - 1 AS INT) AS step_count,
    len(vids) = min(len(vids)) OVER (PARTITION BY request_id) AS is_shortest
FROM walk WHERE vid = goal
