SELECT * EXCLUDE (fee, exact), CAST(
    exact - IF(abs(exact) % 0.00000002 = 0.000000005, exact % 0.00000002, 0) AS DECIMAL(20, 8)
) AS fee
FROM (
    SELECT fetch_seq, height, block_month, t.*, CAST(t.fee AS DECIMAL(32, 20)) AS exact
    FROM (
        SELECT fetch_seq, height, unnest(b.tx) AS t,
            CAST(strftime(make_timestamp(b.time * 1000000), '%Y%m') AS INT) AS block_month
        FROM parsed_replies WHERE usable
    )
)
