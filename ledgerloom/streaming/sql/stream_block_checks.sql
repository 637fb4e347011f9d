WITH blocks AS (
    SELECT DISTINCT ON (ingest_seq) *,
        flatten(list_transform(tx, lambda t: t.vin)) AS inputs,
        flatten(list_transform(tx, lambda t: t.vout)) AS outputs
    FROM rich_blocks
)
SELECT ingest_seq, hash AS block_hash, height, ntx,
    len(tx) AS tx_count, len(inputs) AS input_count, len(outputs) AS output_count,
    len(list_filter(inputs, lambda i: coalesce(i.prevout.scriptpubkey.address, '') = ''))
        + len(list_filter(outputs, lambda o: coalesce(o.scriptpubkey.address, '') = '')) AS null_addresses,
    len(list_filter(inputs, lambda i: i.prevout.scriptpubkey.address <> ''
            AND i.txid IS NOT NULL AND i.vout IS NOT NULL AND i.prevout.value IS NOT NULL))
        + len(list_filter(outputs, lambda o: o.scriptpubkey.address <> '')) AS ledger_count,
    CASE
        WHEN ntx <> tx_count THEN 'tx_count'
        WHEN ledger_count <> input_count + output_count - null_addresses THEN 'ledger_count'
        WHEN ingest_seq IN (SELECT ingest_seq FROM nested_outputs WHERE o.n <> position) THEN 'position'
    END AS problem
FROM blocks
