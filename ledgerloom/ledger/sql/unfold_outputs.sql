SELECT block_hash, block_height, block_time, txid, hash, position AS vout_index, o.value, o.n,
    o.scriptpubkey.asm AS scriptpubkey_asm, o.scriptpubkey.descriptor AS scriptpubkey_descriptor,
    o.scriptpubkey.hex AS scriptpubkey_hex, o.scriptpubkey.address AS scriptpubkey_address,
    o.scriptpubkey.type AS scriptpubkey_type,
    moment AS output_datetime, block_date AS output_date, block_month AS output_month, revision, ingest_seq
FROM nested_outputs
