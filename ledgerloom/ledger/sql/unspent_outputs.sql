SELECT address, txid, source_index, utxo_txid, utxo_vout, value, block_height FROM unspent_credits
