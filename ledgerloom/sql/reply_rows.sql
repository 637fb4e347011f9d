-- The rows that each usable reply gives in the five tables.
SELECT *
FROM (
    SELECT 'transactions' AS table_name, [txid] AS key, fetch_seq, fee AS amount FROM reply_txs
    UNION ALL
    SELECT 'blocks', [b.hash], fetch_seq, NULL FROM parsed_replies WHERE usable
    UNION ALL
    SELECT 'inputs', [txid, position::TEXT], fetch_seq, value FROM reply_inputs
    UNION ALL
    SELECT 'outputs', [txid, position::TEXT], fetch_seq, value FROM reply_outputs
    UNION ALL
    SELECT 'ledger', [txid, position::TEXT, 'input', address], fetch_seq, -value FROM reply_inputs WHERE in_ledger
    UNION ALL
    SELECT 'ledger', [txid, position::TEXT, 'output', address], fetch_seq, value FROM reply_outputs WHERE in_ledger
)
JOIN (SELECT fetch_seq, height, b.hash AS block_hash FROM parsed_replies) USING (fetch_seq)
