SELECT request_id, dst AS address_vid, count(DISTINCT src) AS tx_count, count(*) AS edge_count,
    coalesce(sum(value), 0) AS received_value
FROM usable_lookups r
JOIN tx_vertices v ON (r.txid IS NULL OR r.txid = v.txid) AND (r.block_hash IS NULL OR r.block_hash = v.block_hash)
    AND (height_from IS NULL OR block_height >= height_from) AND (height_to IS NULL OR block_height <= height_to)
    AND (time_from IS NULL OR block_time >= time_from) AND (time_to IS NULL OR block_time <= time_to)
JOIN tx_to_output ON src = vid
GROUP BY ALL
