-- An id spreads only through greater ids, and every transaction id is greater than every address id.
WITH RECURSIVE links AS (
    SELECT src AS vid, dst AS other FROM stored_edges UNION SELECT dst, src FROM stored_edges
), spread (vid, label) AS (
    SELECT vid, vid FROM links WHERE vid LIKE 'addr:%'
    UNION
    SELECT other, label FROM spread JOIN links USING (vid) WHERE other > label
)
SELECT vid AS address_vid, cluster_id,
    count(*) FILTER (vid LIKE 'addr:%') OVER (PARTITION BY cluster_id) AS cluster_addresses,
    count(*) FILTER (vid LIKE 'tx:%') OVER (PARTITION BY cluster_id) AS cluster_txs
FROM (SELECT vid, min(label) AS cluster_id FROM spread GROUP BY vid)
QUALIFY vid LIKE 'addr:%'
