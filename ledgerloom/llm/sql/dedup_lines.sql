WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM (SELECT number, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM docs)
),
common AS (
    SELECT line_key, true AS dropped FROM keyed WHERE line_key <> '' GROUP BY ALL HAVING count(DISTINCT number) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (line_key)
GROUP BY number, doc_id
