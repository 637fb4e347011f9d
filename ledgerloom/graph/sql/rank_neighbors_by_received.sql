SELECT *, row_number() OVER (PARTITION BY address ORDER BY total_received DESC, neighbor_vid) AS place
FROM (
    SELECT n.*, coalesce(sum(value), 0) AS total_received
    FROM requested_neighbors n
    LEFT JOIN current_ledger l ON 'addr:' || l.address = neighbor_vid AND direction = 'output'
    GROUP BY ALL
)
