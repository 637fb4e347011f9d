WITH due AS (
    SELECT edge_type AS kind, src, dst, edge_rank, block_height, value::TEXT::DOUBLE AS value,
        [coin_txid, utxo_vout::TEXT] || IF(direction = 'input', [txid, source_index::TEXT], []) AS properties
    FROM ledger_edges
    QUALIFY row_number() OVER (PARTITION BY src, dst, edge_rank ORDER BY source_index DESC) = 1
    UNION ALL
    SELECT 'tx', 'tx:' || txid, '', 0, block_height, NULL,
        [txid, hash, block_hash, block_height::TEXT, block_time::TEXT]
    FROM current_txs WHERE txid <> ''
), loaded AS (
    SELECT edge_type AS kind, src, dst, edge_rank, value,
        [utxo_txid, utxo_vout::TEXT] || IF(edge_type = 'input_to_tx', [txid, input_index::TEXT], []) AS properties
    FROM stored_edges
    UNION ALL
    SELECT 'tx', vid, '', 0, NULL, [txid, hash, block_hash, block_height::TEXT, block_time::TEXT] FROM tx_vertices
)
SELECT kind, src, dst, edge_rank,
    CASE
        WHEN d.properties IS NULL THEN 'removed'
        WHEN l.properties IS NULL THEN IF(block_height <= (SELECT max(block_height) FROM tx_vertices), 'added', NULL)
        WHEN d.properties IS DISTINCT FROM l.properties THEN 'corrected'
        WHEN round(d.value, 8) IS DISTINCT FROM round(l.value, 8) THEN 'corrected'
    END AS action,
    block_height, l.value AS value_before, d.value AS value_after
FROM due d FULL JOIN loaded l USING (kind, src, dst, edge_rank)
WHERE action IS NOT NULL
