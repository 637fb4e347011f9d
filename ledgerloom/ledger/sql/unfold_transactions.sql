SELECT block_hash, block_height, block_time, block_mediantime, txid, hash, version, size, vsize, weight,
    locktime, len(vin) AS vin_count, len(vout) AS vout_count, fee, hex, moment AS transaction_datetime,
    block_date AS transaction_date, block_month AS transaction_month, revision, ingest_seq
FROM nested_txs
