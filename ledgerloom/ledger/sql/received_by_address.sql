SELECT address, sum(value) AS total_received, max(value) AS largest_output
FROM current_ledger WHERE direction = 'output' GROUP BY address
