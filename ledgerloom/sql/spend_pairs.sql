SELECT d, c
FROM current_ledger d
JOIN current_ledger c ON c.address = d.address AND c.utxo_vout = d.utxo_vout AND c.txid = d.utxo_txid
WHERE d.direction = 'input' AND c.direction = 'output' AND d.address <> '' AND d.txid <> '' AND c.txid <> ''
