-- An id spreads only through greater ids, so a cluster's least id is the one that reaches all of it.
WITH RECURSIVE selected AS (
    SELECT DISTINCT request_id, vid, address_vid
    FROM usable_lookups r
    JOIN tx_vertices v ON (r.txid IS NULL OR r.txid = v.txid) AND (r.block_hash IS NULL OR r.block_hash = v.block_hash)
        AND (height_from IS NULL OR block_height >= height_from) AND (height_to IS NULL OR block_height <= height_to)
        AND (time_from IS NULL OR block_time >= time_from) AND (time_to IS NULL OR block_time <= time_to)
    JOIN (
        SELECT dst AS vid, src AS address_vid FROM input_to_tx UNION ALL SELECT src, dst FROM tx_to_output
    ) USING (vid)
), links AS (
    SELECT DISTINCT request_id, a.address_vid, b.address_vid AS other
    FROM selected a JOIN selected b USING (request_id, vid)
), spread (request_id, address_vid, label) AS (
    SELECT request_id, address_vid, address_vid FROM links GROUP BY ALL HAVING address_vid = min(other)
    UNION
    SELECT request_id, other, label FROM spread JOIN links USING (request_id, address_vid) WHERE other > label
), labels AS (
    SELECT request_id, address_vid, min(label) AS cluster_id FROM spread GROUP BY ALL
)
SELECT * FROM labels JOIN (
    SELECT request_id, cluster_id, count(DISTINCT address_vid) AS cluster_addresses, count(DISTINCT vid) AS cluster_txs
    FROM labels JOIN selected USING (request_id, address_vid) GROUP BY ALL
) USING (request_id, cluster_id)
