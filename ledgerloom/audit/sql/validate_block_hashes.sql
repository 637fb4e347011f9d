SELECT *, bad_rows = 0 AS passed
FROM (
    SELECT 'bad_block_hash_rows' AS check_name, count(*) AS bad_rows
    FROM block_txs WHERE block_hash = hash OR block_hash = txid
    UNION ALL
    SELECT 'bad_address_block_hash_rows', count(*) FROM address_ledger WHERE block_hash = hash OR block_hash = txid
    UNION ALL
    SELECT 'orphan_transaction_block_hash_rows', count(*)
    FROM block_txs WHERE block_hash NOT IN (SELECT hash FROM block_headers)
)
