SELECT * EXCLUDE (incomplete), node_tip - store_tip AS store_lag, store_tip - graph_tip AS graph_lag,
    coalesce(incomplete, store_tip + 1, 0) AS first_incomplete_height
FROM (
    SELECT (SELECT max(height) FROM node_replies) AS node_tip,
        (SELECT max(height) FROM current_headers) AS store_tip,
        (SELECT max(block_month) FROM current_headers) AS store_month,
        (SELECT max(block_height) FROM tx_vertices) AS graph_tip,
        (SELECT min(height) FROM standing_headers
            WHERE ntx <= 0 OR ntx <> (SELECT count(*) FROM current_txs WHERE block_height = height)) AS incomplete
)
