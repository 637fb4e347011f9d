-- An address spreads only through greater ones, so a cluster's least address is the one that reaches all of it.
WITH RECURSIVE selected AS (
    SELECT request_id, address, direction, l.txid, value, block_time
    FROM usable_lookups r
    JOIN current_ledger l ON coalesce(r.txid = l.txid, true) AND coalesce(r.block_hash = l.block_hash, true)
        AND coalesce(block_height >= height_from, true) AND coalesce(block_height <= height_to, true)
        AND coalesce(block_time >= time_from, true) AND coalesce(block_time <= time_to, true)
    WHERE direction IN ('input', 'output') AND address <> '' AND l.txid <> ''
), links AS (
    SELECT DISTINCT request_id, a.address, b.address AS other FROM selected a JOIN selected b USING (request_id, txid)
), spread (request_id, address, label) AS (
    SELECT request_id, address, address FROM links GROUP BY request_id, address HAVING address = min(other)
    UNION
    SELECT request_id, other, label FROM spread JOIN links USING (request_id, address) WHERE other > label
), labels AS (
    SELECT request_id, address, min(label) AS cluster_id FROM spread GROUP BY ALL
)
SELECT request_id, address, cluster_id, count(*) OVER (PARTITION BY request_id, cluster_id) AS cluster_addresses,
    received, spent, first_time, last_time, balance
FROM labels
JOIN (
    SELECT request_id, address, min(block_time) AS first_time, max(block_time) AS last_time,
        coalesce(sum(value) FILTER (direction = 'output'), 0) AS received,
        coalesce(sum(value) FILTER (direction = 'input'), 0) AS spent
    FROM selected GROUP BY ALL
) USING (request_id, address)
JOIN (SELECT address, sum(value_delta) AS balance FROM current_ledger GROUP BY ALL) USING (address)
