WITH stored AS (
    SELECT txid, block_height AS height, count(*) AS outputs, list_sort(list(DISTINCT n)) AS numbers,
        bool_and(vout_index = n) AS in_position
    FROM current_outputs GROUP BY ALL
), pairs AS (
    SELECT o.height, o.txid, o.n, o, s
    FROM reply_outputs o
    JOIN shared_txs USING (fetch_seq, txid)
    LEFT JOIN current_outputs s ON s.txid = o.txid AND s.block_height = o.height AND s.n = o.n
    QUALIFY row_number() OVER (PARTITION BY o.height, o.txid, o.n ORDER BY s.vout_index DESC) = 1
)
SELECT height, txid, CAST(-1 AS BIGINT) AS n,
    unnest(['VIN_COUNT', 'VOUT_COUNT', 'VOUT_N_SET', 'VOUT_POSITION']) AS code,
    unnest([
        len(vin) = coalesce(inputs, 0),
        len(vout) = coalesce(outputs, 0),
        list_sort(list_transform(vout, lambda o: o.n)) = coalesce(numbers, []),
        coalesce(in_position, true)
    ]) AS ok
FROM shared_txs
LEFT JOIN stored USING (txid, height)
LEFT JOIN (
    SELECT txid, block_height AS height, count(*) AS inputs FROM current_inputs GROUP BY ALL
) USING (txid, height)
UNION ALL
SELECT height, txid, n, 'VOUT_MISSING', s.txid IS NOT NULL FROM pairs
UNION ALL
SELECT height, txid, n, unnest(['VOUT_VALUE', 'VOUT_TYPE', 'VOUT_ADDRESS']), unnest([
    o.value = s.value,
    o.type IS NOT DISTINCT FROM s.scriptpubkey_type,
    o.address IS NOT DISTINCT FROM s.scriptpubkey_address
])
FROM pairs WHERE s.txid IS NOT NULL
