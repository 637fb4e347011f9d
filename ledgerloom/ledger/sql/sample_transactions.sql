SELECT transaction_month,
    CAST(row_number() OVER (PARTITION BY transaction_month ORDER BY md5(txid || '|audit'), txid) AS INT) AS place,
    txid, hash, block_hash, block_height, block_time
FROM current_txs WHERE txid <> ''
QUALIFY place <= 5
