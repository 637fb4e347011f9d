SELECT DISTINCT 'addr:' || address AS vid, 'address' AS kind, address FROM address_ledger WHERE address <> ''
UNION ALL BY NAME
SELECT 'tx:' || txid AS vid, 'tx' AS kind, txid, hash, block_hash, block_height, block_time
FROM address_ledger WHERE address <> '' AND txid <> ''
QUALIFY row_number() OVER (
    PARTITION BY txid ORDER BY block_height, direction, source_index, address, revision DESC, ingest_seq DESC
) = 1
