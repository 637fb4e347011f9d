SELECT address, balance, unspent_value, balance - unspent_value AS difference, unmatched_debits
FROM (
    SELECT address, sum(value_delta) AS balance,
        (SELECT coalesce(sum(value), 0) FROM unspent_credits u WHERE u.address = l.address) AS unspent_value,
        count(*) FILTER (direction = 'input' AND (address, utxo_txid, utxo_vout) NOT IN (
            SELECT (address, utxo_txid, utxo_vout) FROM current_ledger WHERE direction = 'output'
        )) AS unmatched_debits
    FROM current_ledger l GROUP BY address
)
WHERE difference <> 0
