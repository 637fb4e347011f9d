SELECT 'input_to_tx' AS edge_type, * FROM input_to_tx
UNION ALL BY NAME
SELECT 'tx_to_output' AS edge_type, * FROM tx_to_output
