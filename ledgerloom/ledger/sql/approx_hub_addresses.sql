SELECT address, count(*) AS estimated_rows, (SELECT count(*) FROM address_ledger) AS total_rows
FROM address_ledger GROUP BY address HAVING estimated_rows * 1000 >= total_rows
