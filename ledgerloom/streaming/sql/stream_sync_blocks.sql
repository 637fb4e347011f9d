SELECT table_name, block_month, count(*) AS current_rows, coalesce(sum(amount), 0) AS value_sum
FROM (
    SELECT * FROM (
        SELECT 'transactions' AS table_name, [txid] AS key, fetch_seq, block_month, fee AS amount FROM reply_txs
        UNION ALL
        SELECT 'blocks', [b.hash], fetch_seq, CAST(strftime(make_timestamp(b.time * 1000000), '%Y%m') AS INT), NULL
        FROM parsed_replies WHERE usable
        UNION ALL
        SELECT 'inputs', [txid, position::TEXT], fetch_seq, block_month, value FROM reply_inputs
        UNION ALL
        SELECT 'outputs', [txid, position::TEXT], fetch_seq, block_month, value FROM reply_outputs
        UNION ALL
        SELECT 'ledger', [address, 'input', txid, position::TEXT], fetch_seq, block_month, -value
        FROM reply_inputs WHERE in_ledger
        UNION ALL
        SELECT 'ledger', [address, 'output', txid, position::TEXT], fetch_seq, block_month, value
        FROM reply_outputs WHERE in_ledger
    )
    QUALIFY row_number() OVER (PARTITION BY table_name, key ORDER BY fetch_seq DESC) = 1
)
GROUP BY ALL
