SELECT address,
    count(*) FILTER (direction = 'output') AS credits, count(*) FILTER (direction = 'input') AS debits,
    sum(IF(direction = 'output', value, 0)) AS received, sum(IF(direction = 'input', value, 0)) AS spent,
    sum(value_delta) AS balance, count(DISTINCT txid) AS tx_count,
    min(block_height) AS first_height, max(block_height) AS last_height,
    min(block_time) AS first_time, max(block_time) AS last_time
FROM current_ledger GROUP BY address
