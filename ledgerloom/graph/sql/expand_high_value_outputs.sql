WITH RECURSIVE starts AS (
    SELECT address, max(value) AS largest_output FROM current_ledger WHERE direction = 'output' AND address <> ''
    GROUP BY address ORDER BY largest_output DESC, address LIMIT 10
), walk (address, largest_output, neighbor_vid, hops) AS (
    SELECT *, 'addr:' || address, 0 FROM starts
    UNION
    SELECT address, largest_output, to_vid, hops + 1
    FROM walk JOIN graph_hops ON from_vid = neighbor_vid WHERE hops < 3
)
SELECT address, largest_output, neighbor_vid, min(hops) AS hops FROM walk GROUP BY ALL
