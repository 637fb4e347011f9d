-- An id spreads only through greater ids, so a cluster's least id is the one that reaches all of it.
WITH RECURSIVE links AS (
    SELECT DISTINCT a.src AS vid, b.src AS other FROM input_to_tx a JOIN input_to_tx b USING (dst)
), spread (vid, label) AS (
    SELECT src, src FROM input_to_tx
    UNION
    SELECT other, label FROM spread JOIN links USING (vid) WHERE other > label
)
SELECT vid AS address_vid, min(label) AS cluster_id FROM spread GROUP BY vid
