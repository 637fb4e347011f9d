SELECT * FROM lookup_requests
WHERE coalesce(txid, block_hash) IS NOT NULL OR coalesce(height_from, height_to, time_from, time_to) IS NOT NULL
