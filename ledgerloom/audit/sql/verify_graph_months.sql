WITH txs AS (
    SELECT 'tx:' || txid AS vid, transaction_month AS block_month, * FROM current_txs WHERE txid <> ''
), expected AS (
    SELECT edge_type, 'tx:' || txid AS vid, address_month AS block_month, list_sort(list(to_json((
        src, dst, IF(direction = 'input', txid, NULL), IF(direction = 'input', source_index, NULL),
        coin_txid, utxo_vout, value::TEXT
    ))::TEXT)) AS edges
    FROM ledger_edges GROUP BY ALL
), stored AS (
    SELECT edge_type, IF(edge_type = 'input_to_tx', dst, src) AS vid, list_sort(list(to_json((
        src, dst, txid, input_index, utxo_txid, utxo_vout, TRY_CAST(value AS DECIMAL(20, 8))::TEXT
    ))::TEXT)) AS edges
    FROM stored_edges GROUP BY ALL
), checks AS (
    SELECT block_month, 'tx_vertex' AS check_name, (t.txid = v.txid AND t.hash = v.hash
        AND t.block_hash = v.block_hash AND t.block_height = v.block_height AND t.block_time = v.block_time)
        IS TRUE AS ok
    FROM txs t LEFT JOIN tx_vertices v USING (vid)
    UNION ALL
    SELECT block_month, check_name, e.edges IS NOT DISTINCT FROM s.edges
    FROM (
        SELECT vid, block_month, unnest(['tx_inputs', 'tx_outputs']) AS check_name,
            unnest(['input_to_tx', 'tx_to_output']) AS edge_type
        FROM txs
    )
    LEFT JOIN expected e USING (edge_type, vid, block_month)
    LEFT JOIN stored s USING (edge_type, vid)
    UNION ALL
    SELECT d.address_month, 'utxo_chain', problem IS NULL FROM walked_chains
    UNION ALL
    SELECT block_month, unnest(['tx_vertex', 'tx_inputs', 'tx_outputs', 'utxo_chain']), NULL
    FROM (SELECT DISTINCT block_month FROM store_records WHERE kind <> 'tx_to_output')
)
SELECT block_month, check_name, count(*) FILTER (ok) AS passed, count(*) FILTER (NOT ok) AS failed,
    CASE WHEN failed > 0 THEN 'FAIL' WHEN passed > 0 THEN 'PASS' ELSE 'SKIP' END AS status
FROM checks GROUP BY block_month, check_name
