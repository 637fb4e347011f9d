SELECT height, code, header_rows, 'node: ' || node_text || ', stored: ' || stored_text AS detail
FROM header_checks WHERE NOT ok
