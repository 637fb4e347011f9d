SELECT address, direction, txid, source_index, block_hash, block_height, utxo_txid, utxo_vout, value_delta, revision
FROM nested_ledger
