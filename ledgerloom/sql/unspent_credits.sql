SELECT c.*
FROM current_ledger c
WHERE direction = 'output' AND NOT EXISTS (
    SELECT 1 FROM current_ledger d
    WHERE d.direction = 'input'
        AND d.address = c.address AND d.utxo_txid = c.utxo_txid AND d.utxo_vout = c.utxo_vout
)
