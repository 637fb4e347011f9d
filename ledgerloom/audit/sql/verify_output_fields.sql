SELECT height, txid, n, code, IF(code = 'VOUT_ADDRESS', 'WARN', 'FAIL') AS severity
FROM content_checks WHERE NOT ok
