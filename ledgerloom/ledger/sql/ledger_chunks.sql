SELECT address_month, place // 2000 * 2000 AS row_offset, count(*) AS row_count,
    arg_min(block_height, place) AS first_height, arg_min(txid, place) AS first_txid,
    arg_max(block_height, place) AS last_height, arg_max(txid, place) AS last_txid,
    sum(value_delta) AS net_value
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY address_month
        ORDER BY block_height, txid, direction, source_index, address, utxo_txid, utxo_vout, ingest_seq
    ) - 1 AS place
    FROM address_ledger
)
GROUP BY ALL
