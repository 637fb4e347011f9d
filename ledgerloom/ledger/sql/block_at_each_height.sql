SELECT height, hash AS block_hash, time AS block_time, block_month, ntx, confirmations, revision,
    nullif(previousblockhash, '') AS previousblockhash, hashes_at_height
FROM standing_headers
