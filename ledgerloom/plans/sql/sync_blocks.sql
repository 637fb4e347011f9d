WITH tip AS (
    SELECT max(height) AS height FROM block_headers
), due AS (
    SELECT DISTINCT height FROM node_replies
    WHERE height >= (SELECT coalesce(height, 0) FROM tip) + (
        SELECT count(*) FROM node_blocks JOIN tip USING (height)
        WHERE b.nTx > 0 AND b.nTx = (SELECT count(*) FROM current_txs WHERE block_height = height)
    )
)
SELECT height, b.hash AS block_hash,
    CAST(strftime(make_timestamp(b.time * 1000000), '%Y%m') AS INT) AS block_month,
    tx_count AS tx_rows, input_count AS input_rows, output_count AS output_rows, output_value,
    ledger_count AS ledger_rows
FROM due LEFT JOIN node_blocks USING (height) LEFT JOIN reply_totals USING (fetch_seq)
QUALIFY bool_and(fetch_seq IS NOT NULL) OVER (ORDER BY height)
