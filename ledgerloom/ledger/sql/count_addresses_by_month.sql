SELECT address_month, count(*) AS ledger_rows, count(DISTINCT address) AS unique_addresses
FROM address_ledger GROUP BY address_month
