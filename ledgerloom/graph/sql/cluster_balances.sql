SELECT cluster_id, count(DISTINCT address_vid) AS cluster_addresses,
    sum(IF(direction = 'output', value, 0)) AS received, sum(IF(direction = 'input', value, 0)) AS spent,
    coalesce(sum(value_delta), 0) AS balance, count(DISTINCT txid) AS tx_count
FROM co_spend_labels LEFT JOIN current_ledger ON 'addr:' || address = address_vid
GROUP BY cluster_id
