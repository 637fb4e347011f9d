SELECT *, CASE
    WHEN ntx <> tx_count THEN 1
    WHEN tx_vin_sum <> inputs_count THEN 2
    WHEN tx_vout_sum <> outputs_count THEN 3
    WHEN ledger_count <> inputs_count + outputs_count - input_null_address_count - output_null_address_count THEN 4
END AS first_failed
FROM (
    SELECT height, arg_max(ntx, (revision, ingest_seq)) AS ntx,
        (SELECT count(*) FROM block_txs WHERE block_height = height) AS tx_count,
        (SELECT coalesce(sum(len(vin)), 0)::BIGINT FROM block_txs WHERE block_height = height) AS tx_vin_sum,
        (SELECT coalesce(sum(len(vout)), 0)::BIGINT FROM block_txs WHERE block_height = height) AS tx_vout_sum,
        (SELECT count(*) FROM tx_inputs WHERE block_height = height) AS inputs_count,
        (SELECT count(*) FROM tx_outputs WHERE block_height = height) AS outputs_count,
        (SELECT count(*) FROM tx_inputs
            WHERE block_height = height AND coalesce(prevout_scriptpubkey_address, '') = '')
            AS input_null_address_count,
        (SELECT count(*) FROM tx_outputs WHERE block_height = height AND coalesce(scriptpubkey_address, '') = '')
            AS output_null_address_count,
        (SELECT count(*) FROM address_ledger WHERE block_height = height) AS ledger_count
    FROM block_headers GROUP BY height
)
