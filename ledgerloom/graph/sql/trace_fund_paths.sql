SELECT legs.*, block_height, block_time,
    (SELECT coalesce(sum(value), 0) FROM current_ledger l
        WHERE 'tx:' || l.txid = tx_vid AND 'addr:' || address = from_vid AND direction = 'input') AS spent,
    (SELECT coalesce(sum(value), 0) FROM current_ledger l
        WHERE 'tx:' || l.txid = tx_vid AND 'addr:' || address = to_vid AND direction = 'output') AS received
FROM (
    SELECT request_id, path, CAST(hop AS INT) AS hop,
        vids[2 * hop - 1] AS from_vid, vids[2 * hop] AS tx_vid, vids[2 * hop + 1] AS to_vid
    FROM (SELECT *, unnest(range(1, step_count // 2 + 1)) AS hop FROM loop_free_paths WHERE is_shortest)
) legs
LEFT JOIN tx_vertices ON vid = tx_vid
