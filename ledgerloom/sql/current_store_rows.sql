-- The current rows of the five tables.
SELECT 'transactions' AS table_name, [txid] AS key, fee AS amount, block_height AS height, block_hash FROM current_txs
UNION ALL
SELECT 'blocks', [hash], NULL, height, hash FROM current_headers
UNION ALL
SELECT 'inputs', [txid, vin_index::TEXT], prevout_value, block_height, block_hash FROM current_inputs
UNION ALL
SELECT 'outputs', [txid, vout_index::TEXT], value, block_height, block_hash FROM current_outputs
UNION ALL
SELECT 'ledger', [txid, source_index::TEXT, direction, address], value_delta, block_height, block_hash
FROM current_ledger
