WITH RECURSIVE walk (request_id, txid, generation) AS (
    SELECT request_id, txid, 0 FROM lookup_requests
    UNION
    SELECT request_id, d.txid, generation + 1
    FROM walk JOIN current_ledger d ON d.utxo_txid = walk.txid
    WHERE generation < 6 AND direction = 'input' AND d.txid <> '' AND d.utxo_txid <> ''
)
SELECT w.*, count(value) AS credit_count, coalesce(sum(value), 0) AS credit_value
FROM (SELECT request_id, txid, min(generation) AS generation FROM walk GROUP BY ALL) w
LEFT JOIN current_ledger c ON c.txid = w.txid AND direction = 'output'
WHERE generation > 0
GROUP BY ALL
