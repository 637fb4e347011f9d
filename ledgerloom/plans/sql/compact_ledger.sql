SELECT address, direction, txid, source_index, hash, block_hash, block_height, block_time, utxo_txid, utxo_vout,
    value, value_delta, address_month, revision, ingest_seq, versions
FROM current_ledger
JOIN (
    SELECT address, direction, txid, source_index, count(*) AS versions FROM address_ledger GROUP BY ALL
) USING (address, direction, txid, source_index)
