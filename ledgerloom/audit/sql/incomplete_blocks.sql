SELECT *, expected - existing AS missing
FROM (
    SELECT hash AS block_hash, height, ntx AS expected,
        (SELECT count(*) FROM current_txs WHERE block_height = height AND transaction_month = block_month) AS existing
    FROM current_headers
)
WHERE NOT (expected > 0 AND missing = 0)
