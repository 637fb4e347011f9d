SELECT height, hash AS block_hash, time AS block_time,
    (SELECT count(*) FROM current_txs WHERE block_height = height) AS tx_count,
    (SELECT coalesce(sum(fee), 0) FROM current_txs WHERE block_height = height) AS fees,
    (SELECT count(*) FROM current_inputs WHERE block_height = height) AS input_count,
    (SELECT coalesce(sum(prevout_value), 0) FROM current_inputs WHERE block_height = height) AS input_value,
    (SELECT count(*) FROM current_outputs WHERE block_height = height) AS output_count,
    (SELECT coalesce(sum(value), 0) FROM current_outputs WHERE block_height = height) AS output_value,
    (SELECT max(value) FROM current_outputs WHERE block_height = height) AS largest_output,
    (SELECT count(DISTINCT address) FROM current_ledger WHERE block_height = height) AS unique_addresses
FROM standing_headers
