SELECT grain, CAST(row_number() OVER (PARTITION BY grain ORDER BY sum(value) DESC, subject) AS INT) AS place,
    subject, sum(value) AS total_value, max(value) AS largest_output, count(*) AS output_count
FROM (
    SELECT 'month' AS grain, CAST(output_month AS TEXT) AS subject, value FROM current_outputs
    UNION ALL SELECT 'block', CAST(block_height AS TEXT), value FROM current_outputs
    UNION ALL SELECT 'tx', txid, value FROM current_outputs
)
GROUP BY grain, subject
QUALIFY place <= 100
