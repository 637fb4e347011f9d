SELECT 'input_to_tx' AS edge_type, 'addr:' || address AS src, 'tx:' || txid AS dst, source_index AS edge_rank,
    utxo_txid AS coin_txid, *
FROM current_ledger WHERE direction = 'input' AND address <> '' AND txid <> '' AND utxo_txid <> ''
UNION ALL
SELECT 'tx_to_output', 'tx:' || txid, 'addr:' || address, utxo_vout, txid, *
FROM current_ledger WHERE direction = 'output' AND address <> '' AND txid <> ''
