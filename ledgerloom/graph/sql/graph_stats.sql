SELECT 'tx' AS metric, count(*) AS total FROM tx_vertices
UNION ALL SELECT 'input_to_tx', count(*) FROM input_to_tx
UNION ALL SELECT 'tx_to_output', count(*) FROM tx_to_output
UNION ALL SELECT 'total_vertices', count(*) FROM tx_vertices
UNION ALL SELECT 'total_edges', count(*) FROM stored_edges
UNION ALL SELECT 'address_endpoints', count(*) FROM (SELECT src FROM input_to_tx UNION SELECT dst FROM tx_to_output)
UNION ALL SELECT 'dangling_tx_endpoints', count(*) FROM (
    (SELECT dst FROM input_to_tx UNION SELECT src FROM tx_to_output) EXCEPT SELECT vid FROM tx_vertices
)
