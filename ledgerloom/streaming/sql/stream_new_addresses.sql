SELECT address, block_height AS first_height, block_time AS first_time, txid AS first_txid
FROM address_ledger WHERE address <> ''
QUALIFY row_number() OVER (PARTITION BY address ORDER BY block_height, block_time, txid) = 1
