WITH incoming AS (
    SELECT 'tx:' || txid AS vid, txid, hash, block_hash, block_height, block_time FROM current_txs WHERE txid <> ''
)
SELECT n.*, CASE
    WHEN v.vid IS NULL THEN 'added'
    WHEN n.txid = v.txid AND n.hash = v.hash AND n.block_hash = v.block_hash
        AND n.block_height = v.block_height AND n.block_time = v.block_time THEN 'same'
    ELSE 'changed'
END AS outcome
FROM incoming n LEFT JOIN tx_vertices v ON v.vid = n.vid
UNION ALL
SELECT *, 'untouched' FROM tx_vertices ANTI JOIN incoming USING (vid)
