SELECT * FROM tx_outputs
QUALIFY row_number() OVER (PARTITION BY txid, vout_index ORDER BY revision DESC, ingest_seq DESC) = 1
