SELECT * FROM address_ledger
QUALIFY row_number() OVER (
    PARTITION BY address, direction, txid, source_index ORDER BY revision DESC, ingest_seq DESC
) = 1
