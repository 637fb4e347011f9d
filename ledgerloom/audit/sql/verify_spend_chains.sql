SELECT d.address, d.txid AS spending_txid, d.source_index AS input_index, c.txid AS prev_txid,
    c.source_index AS output_index, problem
FROM walked_chains
WHERE problem IS NOT NULL AND d.block_height <= (SELECT max(block_height) FROM tx_vertices)
