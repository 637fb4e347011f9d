SELECT *, count(*) OVER (PARTITION BY height) AS hashes_at_height
FROM current_headers
QUALIFY row_number() OVER (PARTITION BY height ORDER BY revision DESC, ingest_seq DESC) = 1
