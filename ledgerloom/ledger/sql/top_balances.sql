SELECT CAST(row_number() OVER (ORDER BY balance DESC, address) AS INT) AS place, address, balance,
    (SELECT count(*) FROM unspent_credits u WHERE u.address = b.address) AS unspent_count
FROM (SELECT address, sum(value_delta) AS balance FROM current_ledger WHERE address <> '' GROUP BY address) b
QUALIFY place <= 100
