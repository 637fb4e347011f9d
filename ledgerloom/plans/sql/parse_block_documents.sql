SELECT r.fetch_seq, r.height, r.usable, u.b.hash AS block_hash, u.b.time AS block_time,
    IF(r.usable, coalesce(u.b.target, ''), NULL) AS target,
    IF(r.usable, coalesce(u.b.previousblockhash, ''), NULL) AS previousblockhash,
    IF(r.usable, coalesce(u.b.nextblockhash, ''), NULL) AS nextblockhash,
    tx_count, input_count, output_count, witness_items, output_value, prevout_value, fee_value
FROM parsed_replies r
LEFT JOIN parsed_replies u ON u.fetch_seq = r.fetch_seq AND u.usable
LEFT JOIN reply_totals t ON t.fetch_seq = r.fetch_seq
