SELECT address_month, block_height, block_hash,
    count(*) AS ledger_rows, count(DISTINCT address) AS unique_addresses
FROM address_ledger
WHERE EXISTS (SELECT 1 FROM block_headers WHERE block_month = address_month AND height = block_height)
GROUP BY ALL
