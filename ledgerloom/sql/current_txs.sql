SELECT * FROM block_txs
QUALIFY row_number() OVER (PARTITION BY txid ORDER BY revision DESC, ingest_seq DESC) = 1
