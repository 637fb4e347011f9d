WITH stored AS (SELECT 'tx:' || txid AS vid, * FROM current_txs WHERE txid <> '')
SELECT * FROM (
    SELECT vid, unnest(['txid', 'hash', 'block_hash', 'block_height', 'block_time']) AS problem,
        unnest([s.txid, s.hash, s.block_hash, s.block_height::TEXT, s.block_time::TEXT]) AS stored_value,
        unnest([v.txid, v.hash, v.block_hash, v.block_height::TEXT, v.block_time::TEXT]) AS graph_value
    FROM stored s JOIN tx_vertices v USING (vid)
) WHERE stored_value IS DISTINCT FROM graph_value
UNION ALL
SELECT vid, 'missing', NULL, NULL FROM stored ANTI JOIN tx_vertices USING (vid)
WHERE block_height <= (SELECT max(block_height) FROM tx_vertices)
UNION ALL
SELECT vid, 'unexpected', NULL, NULL FROM tx_vertices ANTI JOIN stored USING (vid)
