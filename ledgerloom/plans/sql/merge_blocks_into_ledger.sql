SELECT address, direction, txid, source_index, CASE
        WHEN s.revision IS NULL THEN 'added'
        WHEN b.revision > s.revision OR b.revision = s.revision AND b.ingest_seq > s.ingest_seq THEN 'replaced'
        ELSE 'kept'
    END AS outcome,
    IF(outcome = 'kept', s.block_hash, b.block_hash) AS block_hash,
    IF(outcome = 'kept', s.block_height, b.block_height) AS block_height,
    IF(outcome = 'kept', s.value_delta, b.value_delta) AS value_delta,
    IF(outcome = 'kept', s.revision, b.revision) AS revision,
    IF(outcome = 'kept', s.ingest_seq, b.ingest_seq) AS ingest_seq
FROM nested_ledger b LEFT JOIN current_ledger s USING (address, direction, txid, source_index)
