SELECT * FROM tx_inputs
QUALIFY row_number() OVER (PARTITION BY txid, vin_index ORDER BY revision DESC, ingest_seq DESC) = 1
