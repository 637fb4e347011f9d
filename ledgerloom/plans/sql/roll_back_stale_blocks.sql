WITH remaining AS (
    SELECT * FROM (
        SELECT 'ledger' AS kind, [txid, source_index::TEXT, direction, address] AS key,
            block_hash, revision, ingest_seq, value_delta
        FROM address_ledger
        UNION ALL SELECT 'tx', [txid], block_hash, revision, ingest_seq, NULL FROM block_txs
        UNION ALL SELECT 'input', [txid, vin_index::TEXT], block_hash, revision, ingest_seq, NULL FROM tx_inputs
        UNION ALL SELECT 'output', [txid, vout_index::TEXT], block_hash, revision, ingest_seq, NULL FROM tx_outputs
    ) ANTI JOIN stale_blocks USING (block_hash)
    QUALIFY row_number() OVER (PARTITION BY kind, key ORDER BY revision DESC, ingest_seq DESC) = 1
), blocks AS (
    SELECT *,
        (SELECT coalesce(sum(value_delta), 0) FROM current_ledger l WHERE l.block_hash = p.block_hash) AS value_before
    FROM chain_places p
)
SELECT block_hash, height, root_hash, tip_hash, depth, stale,
    count(*) FILTER (kind = 'tx') AS tx_rows, count(*) FILTER (kind = 'input') AS input_rows,
    count(*) FILTER (kind = 'output') AS output_rows, count(*) FILTER (kind = 'ledger') AS ledger_rows,
    coalesce(sum(value_delta), 0) - any_value(value_before) AS value_change
FROM blocks LEFT JOIN remaining USING (block_hash)
GROUP BY ALL
