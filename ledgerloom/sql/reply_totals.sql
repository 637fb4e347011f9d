SELECT fetch_seq, len(b.tx) AS tx_count,
    coalesce(i.inputs, 0) AS input_count, coalesce(o.outputs, 0) AS output_count,
    CAST(coalesce(i.witness_items, 0) AS BIGINT) AS witness_items,
    coalesce(i.debits, 0) + coalesce(o.credits, 0) AS ledger_count,
    coalesce(o.paid, 0) AS output_value, coalesce(i.spent, 0) AS prevout_value, coalesce(t.fees, 0) AS fee_value
FROM parsed_replies
LEFT JOIN (SELECT fetch_seq, sum(fee) AS fees FROM reply_txs GROUP BY ALL) t USING (fetch_seq)
LEFT JOIN (
    SELECT fetch_seq, count(*) AS inputs, count(*) FILTER (in_ledger) AS debits, sum(value) AS spent,
        sum(witness_items) AS witness_items
    FROM reply_inputs GROUP BY ALL
) i USING (fetch_seq)
LEFT JOIN (
    SELECT fetch_seq, count(*) AS outputs, count(*) FILTER (in_ledger) AS credits, sum(value) AS paid
    FROM reply_outputs GROUP BY ALL
) o USING (fetch_seq)
WHERE usable
