WITH sets AS (
    SELECT fetch_seq, height, list_sort(list_transform(b.tx, lambda t: t.txid)) AS node_ids,
        coalesce((SELECT list(txid ORDER BY txid) FROM current_txs WHERE block_height = height), []) AS stored_ids
    FROM node_blocks
), pairs AS (
    SELECT n.height, n.txid, n, s
    FROM reply_txs n
    JOIN sets ON sets.fetch_seq = n.fetch_seq AND len(node_ids) = len(stored_ids)
    LEFT JOIN current_txs s ON s.txid = n.txid AND s.block_height = n.height
)
SELECT height, '' AS txid, 'TX_COUNT' AS code, len(node_ids) = len(stored_ids) AS ok FROM sets
UNION ALL
SELECT height, '', 'TXID_SET', node_ids = stored_ids FROM sets WHERE len(node_ids) = len(stored_ids)
UNION ALL
SELECT height, txid, 'TX_MISSING', s.txid IS NOT NULL FROM pairs
UNION ALL
SELECT height, txid,
    unnest(['TX_HASH', 'TX_VERSION', 'TX_SIZE', 'TX_VSIZE', 'TX_WEIGHT', 'TX_LOCKTIME', 'TX_FEE']),
    unnest([
        n.hash = s.hash, n.version = s.version, n.size = s.size, n.vsize = s.vsize, n.weight = s.weight,
        n.locktime = s.locktime, n.fee IS NOT DISTINCT FROM s.fee
    ])
FROM pairs WHERE s.txid IS NOT NULL
