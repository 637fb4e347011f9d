SELECT edge_type, src, dst, edge_rank, coin_txid AS utxo_txid, n.utxo_vout, CAST(n.value AS DOUBLE) AS value,
    IF(s.src IS NULL, 'added', 'replaced') AS outcome
FROM ledger_edges n LEFT JOIN stored_edges s USING (edge_type, src, dst, edge_rank)
QUALIFY row_number() OVER (PARTITION BY n.src, n.dst, n.edge_rank ORDER BY source_index DESC) = 1
UNION ALL
SELECT edge_type, src, dst, edge_rank, utxo_txid, utxo_vout, value, 'untouched'
FROM stored_edges ANTI JOIN ledger_edges USING (edge_type, src, dst, edge_rank)
