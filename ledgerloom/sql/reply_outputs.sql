SELECT * EXCLUDE (exact), CAST(
    exact - IF(abs(exact) % 0.00000002 = 0.000000005, exact % 0.00000002, 0) AS DECIMAL(20, 8)
) AS value
FROM (
    SELECT fetch_seq, height, block_month, txid, position, o.n, o.scriptPubKey.address AS address,
        o.scriptPubKey.type AS type, CAST(o.value AS DECIMAL(32, 20)) AS exact,
        coalesce(address <> '', false) AS in_ledger
    FROM (SELECT *, unnest(vout) AS o, unnest(range(len(vout))) AS position FROM reply_txs)
)
