SELECT * EXCLUDE (exact), CAST(
    exact - IF(abs(exact) % 0.00000002 = 0.000000005, exact % 0.00000002, 0) AS DECIMAL(20, 8)
) AS value
FROM (
    SELECT fetch_seq, height, block_month, txid, position, i.prevout.scriptPubKey.address AS address,
        coalesce(len(i.txinwitness), 0) AS witness_items, CAST(i.prevout.value AS DECIMAL(32, 20)) AS exact,
        coalesce(address <> '' AND i.txid IS NOT NULL AND i.vout IS NOT NULL AND exact IS NOT NULL, false)
            AS in_ledger
    FROM (SELECT *, unnest(vin) AS i, unnest(range(len(vin))) AS position FROM reply_txs)
)
