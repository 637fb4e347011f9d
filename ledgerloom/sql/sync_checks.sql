WITH comparable AS (
    SELECT height FROM transaction_checks WHERE code = 'TX_COUNT' AND ok
), prevouts AS (
    SELECT i.height, value FROM reply_inputs i JOIN shared_txs USING (fetch_seq, txid)
    UNION ALL
    SELECT height, -prevout_value
    FROM current_inputs i JOIN shared_txs t ON t.txid = i.txid AND t.height = i.block_height
)
SELECT *, code IN ('TX_FEE', 'VOUT_ADDRESS', 'BLOCK_SUM_PREVOUTS') AS soft
FROM (
    SELECT height, code, ok FROM header_checks
    UNION ALL
    SELECT height, code, ok FROM transaction_checks
    UNION ALL
    SELECT height, code, ok FROM content_checks JOIN comparable USING (height) WHERE code <> 'VOUT_POSITION'
    UNION ALL
    SELECT height, 'BLOCK_SUM_PREVOUTS', coalesce(sum(value), 0) = 0
    FROM comparable LEFT JOIN prevouts USING (height) GROUP BY height
)
