WITH vertices AS (
    SELECT 'tx:' || txid AS vid, txid, block_hash, block_height, block_time FROM current_txs
    WHERE txid <> '' AND (
        'tx:' || txid IN (SELECT vid FROM tx_vertices) OR block_height <= (SELECT max(block_height) FROM tx_vertices)
    )
), payments AS (
    SELECT src, dst, value FROM tx_to_output ANTI JOIN graph_repairs USING (src, dst, edge_rank)
    UNION ALL
    SELECT src, dst, value_after FROM graph_repairs WHERE kind = 'tx_to_output' AND action <> 'removed'
)
SELECT request_id, dst AS address_vid, count(DISTINCT src) AS tx_count, count(*) AS edge_count,
    coalesce(sum(value), 0) AS received_value
FROM usable_lookups r
JOIN vertices v ON (r.txid IS NULL OR r.txid = v.txid) AND (r.block_hash IS NULL OR r.block_hash = v.block_hash)
    AND (height_from IS NULL OR block_height >= height_from) AND (height_to IS NULL OR block_height <= height_to)
    AND (time_from IS NULL OR block_time >= time_from) AND (time_to IS NULL OR block_time <= time_to)
JOIN payments ON src = vid
GROUP BY ALL
