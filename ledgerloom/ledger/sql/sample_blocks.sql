SELECT CAST(row_number() OVER (ORDER BY height) AS INT) AS place, *
FROM (
    SELECT height, arg_max(hash, (revision, ingest_seq)) AS block_hash, md5(height || '|audit') AS draw
    FROM block_headers GROUP BY height ORDER BY draw, height LIMIT 20
)
