WITH candidates AS (
    SELECT *, row_number() OVER (
        PARTITION BY address_month
        ORDER BY md5(txid || '|' || address || '|' || utxo_txid || '|audit'), txid, address, source_index
    ) AS turn
    FROM current_ledger WHERE direction = 'input' AND address <> '' AND txid <> '' AND utxo_txid <> ''
    QUALIFY turn <= 5000
)
SELECT d.address_month,
    CAST(row_number() OVER (PARTITION BY d.address_month ORDER BY turn, c.source_index) AS INT) AS place,
    d.address, d.txid AS spending_txid, d.source_index AS input_index, c.txid AS prev_txid,
    c.utxo_vout AS prev_vout, d.value AS input_value, c.value AS output_value, c.address_month AS output_month
FROM candidates d
JOIN current_ledger c ON c.address = d.address AND c.utxo_vout = d.utxo_vout AND c.txid = d.utxo_txid
WHERE c.direction = 'output' AND c.address_month BETWEEN 200901 AND d.address_month
QUALIFY place <= 5
