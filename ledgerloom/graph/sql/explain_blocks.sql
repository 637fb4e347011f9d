WITH senders AS (SELECT DISTINCT block_height AS height, src FROM input_to_tx JOIN tx_vertices ON vid = dst),
    receivers AS (SELECT DISTINCT block_height AS height, dst FROM tx_to_output JOIN tx_vertices ON vid = src),
    spenders AS (
        SELECT DISTINCT block_height AS height, dst AS spender
        FROM input_to_tx JOIN tx_vertices ON vid = 'tx:' || utxo_txid
    )
SELECT block_height, count(*) AS tx_count,
    (SELECT count(*) FROM senders WHERE height = block_height) AS input_addresses,
    (SELECT count(*) FROM receivers WHERE height = block_height) AS output_addresses,
    (SELECT count(*) FROM (FROM senders INTERSECT FROM receivers) WHERE height = block_height) AS both_addresses,
    (SELECT count(*) FROM spenders WHERE height = block_height) AS spending_txs,
    (SELECT count(DISTINCT dst) FROM spenders JOIN tx_to_output ON src = spender WHERE height = block_height)
        AS onward_addresses,
    (SELECT count(DISTINCT address) FROM current_ledger l WHERE l.block_height = v.block_height)
        AS ledger_addresses,
    (SELECT coalesce(sum(value), 0) FROM current_ledger l
        WHERE l.block_height = v.block_height AND direction = 'output') AS received
FROM tx_vertices v WHERE block_height IS NOT NULL GROUP BY block_height
