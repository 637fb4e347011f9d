SELECT block_month, count(DISTINCT hash) AS blocks, min(height) AS first_height, max(height) AS last_height,
    (SELECT min(height) FROM block_headers later WHERE later.block_month > h.block_month) AS next_start,
    block_month = (SELECT max(block_month) FROM block_headers) AS is_latest
FROM block_headers h GROUP BY block_month
