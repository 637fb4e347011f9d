SELECT 'tx' AS kind, vid AS src, '' AS dst, CAST(0 AS BIGINT) AS edge_rank FROM tx_vertices
UNION ALL
SELECT edge_type, src, dst, edge_rank FROM stored_edges
