SELECT d, c, CASE
    WHEN o.src IS NULL THEN 'no_output_edge'
    WHEN i.src IS NULL THEN 'no_input_edge'
    WHEN (o.utxo_txid = c.txid AND o.utxo_vout = c.utxo_vout AND abs(o.value - c.value::DOUBLE) <= 1e-8)
        IS NOT TRUE THEN 'output_edge_differs'
    WHEN (i.txid = d.txid AND i.input_index = d.source_index AND i.utxo_txid = d.utxo_txid
        AND i.utxo_vout = d.utxo_vout AND abs(i.value - d.value::DOUBLE) <= 1e-8)
        IS NOT TRUE THEN 'input_edge_differs'
    WHEN abs(d.value - c.value) > 0.00000001 THEN 'values_differ'
END AS problem
FROM spend_pairs
LEFT JOIN tx_to_output o ON o.src = 'tx:' || c.txid AND o.dst = 'addr:' || c.address AND o.edge_rank = c.utxo_vout
LEFT JOIN input_to_tx i ON i.src = 'addr:' || d.address AND i.dst = 'tx:' || d.txid AND i.edge_rank = d.source_index
WHERE c.address_month <= d.address_month
