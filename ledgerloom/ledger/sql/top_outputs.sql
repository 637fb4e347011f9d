SELECT output_month,
    CAST(row_number() OVER (PARTITION BY output_month ORDER BY value DESC, txid, vout_index) AS INT) AS place,
    txid, vout_index, block_height, scriptpubkey_address AS address, value
FROM current_outputs
QUALIFY place <= 100
