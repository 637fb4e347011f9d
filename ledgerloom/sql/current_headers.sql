SELECT * FROM block_headers
QUALIFY row_number() OVER (PARTITION BY hash ORDER BY revision DESC, ingest_seq DESC) = 1
