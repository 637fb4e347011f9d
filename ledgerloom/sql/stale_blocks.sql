SELECT block_hash FROM chain_places WHERE stale
