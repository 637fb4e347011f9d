SELECT IF(direction = 'input', 'input_to_tx', 'tx_to_output') AS edge_type,
    IF(direction = 'input', 'addr:' || address, 'tx:' || txid) AS src,
    IF(direction = 'input', 'tx:' || txid, 'addr:' || address) AS dst,
    source_index AS edge_rank, utxo_txid, utxo_vout, CAST(value AS DOUBLE) AS value, vertex.block_height
FROM nested_ledger
JOIN (
    SELECT txid, arg_max(block_height, (revision, ingest_seq)) AS block_height FROM nested_txs GROUP BY txid
) vertex USING (txid)
WHERE txid <> '' AND utxo_txid <> ''
