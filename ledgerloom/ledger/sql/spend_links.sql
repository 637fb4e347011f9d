SELECT d.address, d.txid AS spending_txid, d.source_index AS input_index, c.txid AS prev_txid,
    c.source_index AS output_index, c.utxo_vout AS prev_vout, d.value AS input_value, c.value AS output_value,
    c.address_month AS output_month,
    d.block_height - c.block_height AS age_blocks, d.block_time - c.block_time AS age_seconds
FROM spend_pairs
