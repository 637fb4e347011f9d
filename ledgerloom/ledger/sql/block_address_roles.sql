SELECT block_height, address, IF(min(direction) = max(direction), min(direction), 'both') AS activity,
    count(DISTINCT txid) AS tx_count, sum(value_delta) AS net_change
FROM current_ledger WHERE direction IN ('input', 'output')
GROUP BY block_height, address
