SELECT height, txid, code, IF(code = 'TX_FEE', 'WARN', 'FAIL') AS severity FROM transaction_checks WHERE NOT ok
