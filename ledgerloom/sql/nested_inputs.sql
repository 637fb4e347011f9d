SELECT * EXCLUDE (vin, vout), unnest(vin) AS i, unnest(range(len(vin))) AS position FROM nested_txs
