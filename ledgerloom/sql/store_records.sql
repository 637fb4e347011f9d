SELECT 'tx' AS kind, 'tx:' || txid AS src, '' AS dst, CAST(0 AS BIGINT) AS edge_rank, txid, '' AS address,
    txid AS utxo_txid, block_height, transaction_month AS block_month, 0 AS value
FROM current_txs WHERE txid <> ''
UNION ALL
SELECT edge_type, src, dst, edge_rank, txid, address, utxo_txid, block_height, address_month, value
FROM ledger_edges
