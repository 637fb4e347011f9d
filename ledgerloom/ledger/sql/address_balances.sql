SELECT address, sum(value_delta) AS balance FROM current_ledger GROUP BY address
