SELECT block_month, count(*) FILTER (kind = 'tx') AS tx_count,
    count(*) FILTER (kind = 'input_to_tx') AS input_count, count(*) FILTER (kind = 'tx_to_output') AS output_count
FROM (SELECT CAST(200901 + i // 12 * 100 + i % 12 AS INT) AS block_month FROM range(180) months (i))
LEFT JOIN store_records USING (block_month)
GROUP BY block_month
