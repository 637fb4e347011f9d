SELECT request_id, i.edge_rank AS input_rank, i.src AS address_vid, o.src AS funding_vid,
    o.edge_rank AS output_rank, o.value AS paid, i.value AS spent
FROM lookup_requests r
JOIN input_to_tx i ON i.dst = 'tx:' || r.txid
JOIN tx_to_output o ON o.src = 'tx:' || i.utxo_txid AND o.dst = i.src AND o.edge_rank = i.utxo_vout
