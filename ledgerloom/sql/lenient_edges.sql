SELECT 'input_to_tx' AS edge_type, 'addr:' || address AS src, 'tx:' || txid AS dst, source_index AS edge_rank, *
FROM address_ledger WHERE lower(direction) = 'input' AND address <> '' AND txid <> ''
UNION ALL
SELECT 'tx_to_output', 'tx:' || txid, 'addr:' || address, utxo_vout, *
FROM address_ledger WHERE lower(direction) = 'output' AND address <> '' AND txid <> ''
