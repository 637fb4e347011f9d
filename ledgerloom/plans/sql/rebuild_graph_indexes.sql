SELECT index_name, lookup_key, count(*) AS entries, count(DISTINCT target) AS targets,
    min(target) AS first_target, max(target) AS last_target, coalesce(sum(value), 0) AS value_sum
FROM (
    SELECT unnest(['forward', 'reverse']) AS index_name, unnest([src, dst]) AS lookup_key,
        unnest([dst, src]) AS target, value
    FROM stored_edges
    UNION ALL
    SELECT unnest(['txid', 'block_hash', 'block_height', 'block_time']),
        unnest([txid, block_hash, block_height::TEXT, block_time::TEXT]), vid, NULL
    FROM tx_vertices
)
WHERE lookup_key IS NOT NULL
GROUP BY ALL
