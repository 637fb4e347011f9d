SELECT block_hash, block_height, block_time, txid, hash, position AS vin_index, i.coinbase,
    i.txid AS vin_txid, i.vout AS vin_vout, i.scriptsig.asm AS scriptsig_asm, i.scriptsig.hex AS scriptsig_hex,
    i.txinwitness, i.sequence, i.prevout.generated AS prevout_generated,
    i.prevout.height AS prevout_height, i.prevout.value AS prevout_value,
    i.prevout.scriptpubkey.asm AS prevout_scriptpubkey_asm,
    i.prevout.scriptpubkey.descriptor AS prevout_scriptpubkey_descriptor,
    i.prevout.scriptpubkey.hex AS prevout_scriptpubkey_hex,
    i.prevout.scriptpubkey.address AS prevout_scriptpubkey_address,
    i.prevout.scriptpubkey.type AS prevout_scriptpubkey_type,
    moment AS input_datetime, block_date AS input_date, block_month AS input_month, revision, ingest_seq
FROM nested_inputs
