SELECT address, sum(value_delta) AS balance, count(*) AS ledger_rows, max(block_height) AS last_height
FROM current_ledger GROUP BY address
