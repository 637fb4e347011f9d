SELECT request_id, IF(edge_type = 'input_to_tx', 'input', 'output') AS side,
    IF(edge_type = 'input_to_tx', src, dst) AS address_vid, edge_rank, utxo_txid, utxo_vout, value,
    block_height, block_time
FROM lookup_requests r
JOIN stored_edges ON 'tx:' || r.txid = IF(edge_type = 'input_to_tx', dst, src)
LEFT JOIN tx_vertices ON vid = 'tx:' || r.txid
