SELECT * EXCLUDE (in_graph), count(*) FILTER (NOT in_graph) AS ledger_count, count(*) FILTER (in_graph) AS graph_count
FROM (
    SELECT edge_type, src, dst, txid, input_index, utxo_txid, utxo_vout,
        TRY_CAST(value AS DECIMAL(20, 8)) AS value, true AS in_graph
    FROM stored_edges
    UNION ALL
    SELECT edge_type, src, dst, IF(direction = 'input', txid, NULL), IF(direction = 'input', source_index, NULL),
        coin_txid, utxo_vout, value, false
    FROM ledger_edges WHERE block_height <= (SELECT max(block_height) FROM tx_vertices)
)
GROUP BY ALL HAVING ledger_count <> graph_count
