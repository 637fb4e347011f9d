WITH repaired AS (
    SELECT height, fetch_seq FROM node_blocks
    WHERE height <= (SELECT max(height) FROM block_headers)
        AND height IN (SELECT height FROM sync_checks WHERE ok IS NOT TRUE AND soft IS NOT TRUE)
), earlier AS (
    SELECT height, table_name, key, amount FROM current_store_rows SEMI JOIN repaired USING (height)
), reloaded AS (
    SELECT height, table_name, key, amount FROM reply_rows SEMI JOIN repaired USING (fetch_seq)
    QUALIFY row_number() OVER (PARTITION BY table_name, key ORDER BY height DESC) = 1
), bare_inputs AS (
    SELECT height, [txid, position::TEXT, 'input'] AS debit FROM reply_inputs SEMI JOIN repaired USING (fetch_seq)
    WHERE value IS NULL AND address IS NULL
), afterwards AS (
    SELECT * FROM reloaded
    UNION ALL
    SELECT * FROM earlier e ANTI JOIN reloaded USING (table_name, key)
    WHERE EXISTS (SELECT 1 FROM bare_inputs i WHERE i.height = e.height AND i.debit = e.key[:3])
)
SELECT height, table_name, count(old_key) AS rows_before, count(new_key) AS rows_after,
    count(old_key) FILTER (new_key IS NULL) AS removed_rows,
    coalesce(sum(old_amount), 0) AS value_before, coalesce(sum(new_amount), 0) AS value_after
FROM (SELECT height, unnest(['blocks', 'transactions', 'inputs', 'outputs', 'ledger']) AS table_name FROM repaired)
LEFT JOIN (
    SELECT height, table_name, e.key AS old_key, e.amount AS old_amount, a.key AS new_key, a.amount AS new_amount
    FROM earlier e FULL JOIN afterwards a USING (height, table_name, key)
) USING (height, table_name)
GROUP BY ALL
