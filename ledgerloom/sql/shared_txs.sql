SELECT n.*
FROM reply_txs n
JOIN node_blocks USING (fetch_seq)
JOIN current_txs s ON s.txid = n.txid AND s.block_height = n.height
