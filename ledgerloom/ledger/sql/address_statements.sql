SELECT address, block_height,
    sum(IF(direction = 'output', value, 0)) AS received, sum(IF(direction = 'input', value, 0)) AS spent,
    count(DISTINCT txid) AS tx_count,
    sum(sum(value_delta)) OVER (PARTITION BY address ORDER BY block_height) AS balance
FROM current_ledger
WHERE address IN (SELECT address FROM address_requests)
GROUP BY address, block_height
