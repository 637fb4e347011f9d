SELECT address, address_month,
    sum(sum(value_delta)) OVER so_far - sum(value_delta) AS opening_balance,
    sum(value_delta) AS net_change,
    sum(sum(value_delta)) OVER so_far AS closing_balance
FROM current_ledger
GROUP BY address, address_month
WINDOW so_far AS (PARTITION BY address ORDER BY address_month)
