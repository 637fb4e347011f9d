(
    SELECT 'output' AS side, block_height, block_hash, txid, vout_index AS source_index, n,
        scriptpubkey_type AS script_type, scriptpubkey_address AS address
    FROM tx_outputs WHERE coalesce(scriptpubkey_address, '') = ''
    ORDER BY block_height, txid, vout_index, ingest_seq LIMIT 100
) UNION ALL (
    SELECT 'input', block_height, block_hash, txid, vin_index, NULL,
        prevout_scriptpubkey_type, prevout_scriptpubkey_address
    FROM tx_inputs WHERE coalesce(prevout_scriptpubkey_address, '') = ''
    ORDER BY block_height, txid, vin_index, ingest_seq LIMIT 100
)
