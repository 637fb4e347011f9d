WITH RECURSIVE links AS (
    SELECT c.hash, p.hash AS parent, c.height, c.revision, c.ingest_seq
    FROM current_headers c
    LEFT JOIN current_headers p ON p.hash = c.previousblockhash AND p.hash <> '' AND p.height < c.height
), placed (hash, root_hash, depth) AS (
    SELECT hash, hash, 0::BIGINT FROM links WHERE parent IS NULL
    UNION ALL
    SELECT l.hash, root_hash, depth + 1 FROM placed p JOIN links l ON l.parent = p.hash
), tips AS (
    SELECT root_hash, hash AS tip_hash FROM placed JOIN links USING (hash)
    QUALIFY row_number() OVER (PARTITION BY root_hash ORDER BY height DESC, revision DESC, ingest_seq DESC) = 1
), winners (hash) AS (
    SELECT tip_hash FROM tips
    UNION ALL
    SELECT parent FROM winners JOIN links USING (hash) WHERE parent IS NOT NULL
)
SELECT hash AS block_hash, height, root_hash, tip_hash, depth, hash NOT IN (SELECT hash FROM winners) AS stale
FROM placed JOIN links USING (hash) JOIN tips USING (root_hash)
