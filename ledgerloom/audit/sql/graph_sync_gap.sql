SELECT block_height, count(*) AS expected, count(*) FILTER (txid IN (SELECT txid FROM tx_vertices)) AS present,
    expected - present AS missing, IF(present = 0, 'absent', 'partial') AS state
FROM current_txs GROUP BY block_height HAVING missing > 0
