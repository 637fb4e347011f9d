SELECT *, graph_rows - due_rows AS difference, IF(graph_rows = due_rows, 'PASS', 'FAIL') AS verdict
FROM (
    SELECT kind,
        (SELECT count(*) FROM store_records s WHERE s.kind = k.kind) AS source_rows,
        (SELECT count(*) FROM store_records s
            WHERE s.kind = k.kind AND block_height <= (SELECT max(block_height) FROM tx_vertices)) AS due_rows,
        (SELECT count(*) FROM graph_records g WHERE g.kind = k.kind) AS graph_rows
    FROM (VALUES ('tx'), ('input_to_tx'), ('tx_to_output')) k (kind)
)
