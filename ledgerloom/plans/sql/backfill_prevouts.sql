WITH spends AS (
    SELECT * FROM (
        SELECT txid, vin_index, block_height, vin_txid, vin_vout, prevout_value AS own_value,
            nullif(prevout_scriptpubkey_address, '') AS own_address, revision, ingest_seq, false AS waiting
        FROM tx_inputs
        UNION ALL
        SELECT txid, position, block_height, i.txid, i.vout, i.prevout.value,
            nullif(i.prevout.scriptpubkey.address, ''), revision, ingest_seq, true
        FROM nested_inputs
    )
    QUALIFY row_number() OVER (PARTITION BY txid, vin_index ORDER BY revision DESC, ingest_seq DESC, waiting DESC) = 1
), sources AS (
    SELECT vin_txid, vin_vout, paid, payee FROM (
        SELECT txid AS vin_txid, vout_index AS vin_vout, value AS paid, nullif(scriptpubkey_address, '') AS payee,
            revision, ingest_seq, false AS waiting
        FROM tx_outputs
        UNION ALL
        SELECT txid, position, o.value, nullif(o.scriptpubkey.address, ''), revision, ingest_seq, true
        FROM nested_outputs
    )
    QUALIFY row_number() OVER (
        PARTITION BY vin_txid, vin_vout ORDER BY revision DESC, ingest_seq DESC, waiting DESC
    ) = 1
), completed AS (
    SELECT txid, vin_index, block_height,
        CASE
            WHEN paid IS NULL THEN 'no_source'
            WHEN own_value <> paid OR own_address <> payee THEN 'conflict'
            WHEN own_value IS NULL OR own_address IS NULL AND payee IS NOT NULL THEN 'filled'
            ELSE 'unchanged'
        END AS status,
        IF(status = 'filled', coalesce(own_address, payee), own_address) AS address,
        IF(status = 'filled', paid, own_value) AS value
    FROM spends LEFT JOIN sources USING (vin_txid, vin_vout)
    WHERE vin_txid <> '' AND vin_vout IS NOT NULL
)
SELECT *, status = 'filled' AND address IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM address_ledger l
    WHERE l.address = c.address AND l.direction = 'input' AND l.txid = c.txid AND l.source_index = c.vin_index
) AS debit_added
FROM completed c
