WITH remaining AS (
    SELECT * FROM address_ledger ANTI JOIN stale_blocks USING (block_hash)
    QUALIFY row_number() OVER (
        PARTITION BY address, direction, txid, source_index ORDER BY revision DESC, ingest_seq DESC
    ) = 1
)
SELECT address, sum(value_delta) AS balance, count(*) AS ledger_rows, max(block_height) AS last_height
FROM remaining GROUP BY address
