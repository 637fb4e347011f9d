WITH tip AS (
    SELECT max(height) AS height FROM block_headers
), answers AS (
    SELECT fetch_seq, height, usable, b.hash AS block_hash FROM parsed_replies
    WHERE height >= (SELECT coalesce(height, 0) FROM tip) + (
        SELECT count(*) FROM node_blocks JOIN tip USING (height)
        WHERE b.nTx > 0 AND b.nTx = (SELECT count(*) FROM current_txs WHERE block_height = height)
    )
), holes AS (
    SELECT height, min(fetch_seq) AS fetch_seq FROM answers GROUP BY height HAVING NOT bool_or(usable)
), inserted AS (
    SELECT * FROM answers a
    WHERE usable AND NOT EXISTS (SELECT 1 FROM holes h WHERE h.height < a.height AND h.fetch_seq < a.fetch_seq)
), afterwards AS (
    SELECT * FROM (
        SELECT * FROM reply_rows SEMI JOIN inserted USING (fetch_seq)
        UNION ALL BY NAME
        SELECT * FROM current_store_rows
    )
    QUALIFY row_number() OVER (PARTITION BY table_name, key ORDER BY fetch_seq DESC NULLS LAST) = 1
)
SELECT block_hash, i.height, inserts,
    count(*) FILTER (table_name = 'transactions') AS tx_rows,
    count(*) FILTER (table_name = 'inputs') AS input_rows,
    count(*) FILTER (table_name = 'outputs') AS output_rows,
    count(*) FILTER (table_name = 'ledger') AS ledger_rows,
    coalesce(sum(amount) FILTER (table_name = 'transactions'), 0) AS fees,
    coalesce(sum(amount) FILTER (table_name = 'ledger'), 0) AS net_value
FROM (SELECT block_hash, arg_max(height, fetch_seq) AS height, count(*) AS inserts FROM inserted GROUP BY ALL) i
LEFT JOIN afterwards USING (block_hash)
GROUP BY ALL
