SELECT txid, block_hash, block_height, CASE
    WHEN block_hash = hash OR block_hash = txid THEN 'own_hash'
    WHEN block_height IN (SELECT height FROM block_headers) THEN 'other_block'
    ELSE 'no_block'
END AS cause
FROM current_txs WHERE block_hash NOT IN (SELECT hash FROM block_headers)
