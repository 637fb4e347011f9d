SELECT *
FROM (
    SELECT o.scriptpubkey.address AS address, 'output' AS direction, txid, position AS source_index, hash,
        block_hash, block_height, block_time, txid AS utxo_txid, position AS utxo_vout,
        o.value AS value, o.value AS value_delta, block_month AS address_month, revision, ingest_seq
    FROM nested_outputs
    UNION ALL
    SELECT i.prevout.scriptpubkey.address, 'input', txid, position, hash,
        block_hash, block_height, block_time, i.txid, i.vout,
        i.prevout.value, -i.prevout.value, block_month, revision, ingest_seq
    FROM nested_inputs
)
WHERE address <> '' AND utxo_txid IS NOT NULL AND utxo_vout IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY address, direction, txid, source_index ORDER BY revision DESC, ingest_seq DESC
) = 1
