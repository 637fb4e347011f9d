SELECT block_height, count(*) AS ledger_rows,
    sum(IF(direction = 'output', value, 0)) AS received, sum(IF(direction = 'input', value, 0)) AS spent,
    count(DISTINCT address) AS unique_addresses
FROM current_ledger GROUP BY block_height
