SELECT height, ['block_row', 'header', 'tx_set', 'tx', 'counts', 'output', 'soft'][first_stage] AS stage,
    CASE WHEN stage IS NULL THEN 'PASS' WHEN stage = 'soft' THEN 'WARN' ELSE 'FAIL' END AS verdict
FROM (
    SELECT height, min(CASE
        WHEN ok THEN NULL
        WHEN soft THEN 7
        WHEN code = 'BLOCK_ROW_EXISTS' THEN 1
        WHEN code LIKE 'BLOCK%' THEN 2
        WHEN code IN ('TX_COUNT', 'TXID_SET') THEN 3
        WHEN code LIKE 'TX%' THEN 4
        WHEN code IN ('VIN_COUNT', 'VOUT_COUNT', 'VOUT_N_SET') THEN 5
        ELSE 6
    END) AS first_stage
    FROM sync_checks GROUP BY height
)
