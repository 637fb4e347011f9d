WITH remaining AS (
    SELECT * FROM lenient_edges ANTI JOIN stale_blocks USING (block_hash)
), edges AS (
    SELECT txid, edge_type = 'input_to_tx' AS is_input, value FROM remaining
    QUALIFY row_number() OVER (
        PARTITION BY src, dst, edge_rank ORDER BY revision DESC, ingest_seq DESC, value DESC
    ) = 1
), vertices AS (
    SELECT txid, arg_max(block_height, (revision, ingest_seq, block_height)) AS block_height
    FROM remaining GROUP BY txid
)
SELECT 'tx:' || txid AS vid, block_height,
    count(*) FILTER (is_input) AS input_edges, count(*) FILTER (NOT is_input) AS output_edges,
    sum(IF(is_input, value, 0))::DOUBLE AS input_value, sum(IF(is_input, 0, value))::DOUBLE AS output_value
FROM vertices JOIN edges USING (txid)
GROUP BY ALL
