WITH tip AS (SELECT max(block_height) AS height FROM tx_vertices)
SELECT edge_type, src, dst, edge_rank, direction, txid, hash, block_hash, block_height, block_time, utxo_txid,
    utxo_vout, source_index, CAST(value AS DOUBLE) AS value, CAST(value_delta AS DOUBLE) AS value_delta, revision
FROM lenient_edges
WHERE block_height <= (SELECT max(height) FROM block_headers)
    AND block_height >= (SELECT coalesce(height, 0) FROM tip) + (
        SELECT IF(count(*) > 0 AND count(*) = count(*) FILTER (txid IN (SELECT txid FROM tx_vertices)), 1, 0)
        FROM current_txs JOIN tip ON block_height = height
    )
QUALIFY row_number() OVER (
    PARTITION BY src, dst, edge_rank ORDER BY revision DESC, ingest_seq DESC, source_index DESC, direction DESC
) = 1
