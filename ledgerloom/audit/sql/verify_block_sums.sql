SELECT *, CASE
    WHEN node_outputs <> stored_outputs THEN 'FAIL' WHEN node_prevouts <> stored_prevouts THEN 'WARN' ELSE 'PASS'
END AS verdict
FROM (
    SELECT height, output_value AS node_outputs,
        (SELECT coalesce(sum(value), 0) FROM current_outputs WHERE block_height = height) AS stored_outputs,
        prevout_value AS node_prevouts,
        (SELECT coalesce(sum(i.prevout_value), 0) FROM current_inputs i WHERE block_height = height)
            AS stored_prevouts
    FROM node_blocks JOIN reply_totals USING (fetch_seq)
    WHERE height IN (SELECT height FROM current_headers)
)
