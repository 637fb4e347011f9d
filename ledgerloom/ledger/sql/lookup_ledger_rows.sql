SELECT request_id, address, direction, l.txid, source_index, block_height, block_time, address_month,
    utxo_txid, utxo_vout, value_delta
FROM usable_lookups r
JOIN current_ledger l ON coalesce(r.txid = l.txid, true) AND coalesce(r.block_hash = l.block_hash, true)
    AND coalesce(block_height >= height_from, true) AND coalesce(block_height <= height_to, true)
    AND coalesce(block_time >= time_from, true) AND coalesce(block_time <= time_to, true)
