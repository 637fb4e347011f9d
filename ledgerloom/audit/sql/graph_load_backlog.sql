SELECT kind, txid, address, edge_rank, min(block_height) AS block_height
FROM store_records ANTI JOIN graph_records USING (kind, src, dst, edge_rank)
GROUP BY ALL
