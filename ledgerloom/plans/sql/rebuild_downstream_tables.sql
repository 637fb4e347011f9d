SELECT table_name, block_month, count(*) AS current_rows, coalesce(sum(amount), 0) AS value_sum
FROM (
    SELECT 'transactions' AS table_name, block_month, fee AS amount FROM nested_txs
    QUALIFY row_number() OVER (PARTITION BY txid ORDER BY revision DESC, ingest_seq DESC) = 1
    UNION ALL
    SELECT 'inputs', block_month, i.prevout.value FROM nested_inputs
    QUALIFY row_number() OVER (PARTITION BY txid, position ORDER BY revision DESC, ingest_seq DESC) = 1
    UNION ALL
    SELECT 'outputs', block_month, o.value FROM nested_outputs
    QUALIFY row_number() OVER (PARTITION BY txid, position ORDER BY revision DESC, ingest_seq DESC) = 1
    UNION ALL
    SELECT 'ledger', address_month, value_delta FROM nested_ledger
)
GROUP BY ALL
