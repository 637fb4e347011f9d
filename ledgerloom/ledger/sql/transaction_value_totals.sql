SELECT txid, block_height, fee, coalesce(i.items, 0) AS input_count, coalesce(o.items, 0) AS output_count,
    coalesce(i.total, 0) AS input_value, coalesce(o.total, 0) AS output_value,
    input_value - output_value - fee AS unexplained
FROM current_txs
LEFT JOIN (
    SELECT txid, block_height, count(*) AS items, sum(prevout_value) AS total FROM current_inputs GROUP BY ALL
) i USING (txid, block_height)
LEFT JOIN (
    SELECT txid, block_height, count(*) AS items, sum(value) AS total FROM current_outputs GROUP BY ALL
) o USING (txid, block_height)
