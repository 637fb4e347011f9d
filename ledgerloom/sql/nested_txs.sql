SELECT * EXCLUDE (t), t.*, CAST(moment AS DATE) AS block_date, CAST(strftime(moment, '%Y%m') AS INT) AS block_month
FROM (
    SELECT hash AS block_hash, height AS block_height, time AS block_time, mediantime AS block_mediantime,
        make_timestamp(time * 1000000) AS moment, revision, ingest_seq, unnest(tx) AS t
    FROM rich_blocks
)
