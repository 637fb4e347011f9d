SELECT block_height, count(DISTINCT address) AS active_addresses,
    count(DISTINCT address) FILTER (block_height = debut) AS new_addresses,
    active_addresses - new_addresses AS returning_addresses,
    CAST(sum(new_addresses) OVER (ORDER BY block_height) AS BIGINT) AS known_addresses
FROM (SELECT *, min(block_height) OVER (PARTITION BY address) AS debut FROM current_ledger)
GROUP BY block_height
