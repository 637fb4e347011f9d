SELECT * EXCLUDE (vin, vout), unnest(vout) AS o, unnest(range(len(vout))) AS position FROM nested_txs
