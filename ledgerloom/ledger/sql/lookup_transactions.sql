SELECT request_id, t.txid, hash, t.block_hash, block_height, block_time,
    'tx:' || t.txid IN (SELECT vid FROM tx_vertices) AS in_graph
FROM usable_lookups r
JOIN current_txs t ON coalesce(r.txid = t.txid, true) AND coalesce(r.block_hash = t.block_hash, true)
    AND coalesce(block_height >= height_from, true) AND coalesce(block_height <= height_to, true)
    AND coalesce(block_time >= time_from, true) AND coalesce(block_time <= time_to, true)
