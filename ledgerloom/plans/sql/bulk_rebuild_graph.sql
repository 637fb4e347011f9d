SELECT block_month, kind, count(*) AS record_count, count(DISTINCT src) AS start_ids,
    CAST(sum(value) AS DOUBLE) AS value_sum
FROM store_records GROUP BY ALL
