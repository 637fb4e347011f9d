SELECT transaction_month AS block_month, 'tx_vertices' AS file_name,
    concat_ws(',', 'tx:' || txid, txid, hash, block_hash, block_height, block_time) AS record
FROM current_txs WHERE txid <> ''
UNION ALL
SELECT address_month, edge_type || '_edges', IF(
    direction = 'input',
    concat_ws(',', src, dst, edge_rank, txid, source_index, utxo_txid, utxo_vout, value),
    concat_ws(',', src, dst, edge_rank, utxo_txid, utxo_vout, value)
)
FROM ledger_edges WHERE utxo_txid <> ''
