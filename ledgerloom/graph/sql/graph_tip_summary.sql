WITH tip AS (SELECT * FROM tx_vertices WHERE block_height = (SELECT max(block_height) FROM tx_vertices)),
    senders AS (SELECT DISTINCT src FROM input_to_tx WHERE dst IN (SELECT vid FROM tip)),
    receivers AS (SELECT DISTINCT dst FROM tx_to_output WHERE src IN (SELECT vid FROM tip))
SELECT block_height, count(*) AS tx_count,
    (SELECT count(*) FROM senders) AS input_addresses,
    (SELECT count(*) FROM receivers) AS output_addresses,
    (SELECT count(*) FROM (FROM senders INTERSECT FROM receivers)) AS both_addresses,
    (SELECT count(*) FROM (FROM senders UNION FROM receivers)) AS total_addresses
FROM tip GROUP BY block_height
