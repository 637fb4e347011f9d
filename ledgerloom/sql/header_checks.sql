WITH counted AS (
    SELECT *, (SELECT count(*) FROM current_headers h WHERE h.height = n.height) AS header_rows FROM node_blocks n
)
SELECT height, header_rows, 'BLOCK_ROW_EXISTS' AS code, header_rows = 1 AS ok,
    '1' AS node_text, CAST(header_rows AS TEXT) AS stored_text
FROM counted
UNION ALL
SELECT height, header_rows, 'BLOCK_' || f[1],
    IF(f[1] = 'DIFFICULTY', abs(TRY_CAST(f[2] AS DOUBLE) - TRY_CAST(f[3] AS DOUBLE)) < 1e-12, f[2] = f[3]),
    f[2], f[3]
FROM (
    SELECT height, header_rows, unnest([
        ['HASH', b.hash, h.hash],
        ['TIME', b.time::TEXT, h.time::TEXT],
        ['MEDIANTIME', b.mediantime::TEXT, h.mediantime::TEXT],
        ['NTX', b.nTx::TEXT, h.ntx::TEXT],
        ['SIZE', b.size::TEXT, h.size::TEXT],
        ['WEIGHT', b.weight::TEXT, h.weight::TEXT],
        ['STRIPPEDSIZE', b.strippedsize::TEXT, h.strippedsize::TEXT],
        ['VERSIONHEX', b.versionHex, h.versionhex],
        ['MERKLEROOT', b.merkleroot, h.merkleroot],
        ['BITS', b.bits, h.bits],
        ['CHAINWORK', b.chainwork, h.chainwork],
        ['DIFFICULTY', b.difficulty::TEXT, h.difficulty::TEXT],
        ['PREVHASH', coalesce(b.previousblockhash, ''), coalesce(h.previousblockhash, '')],
        ['NEXTHASH', coalesce(b.nextblockhash, ''), coalesce(h.nextblockhash, '')]
    ]) AS f
    FROM counted JOIN current_headers h USING (height)
    WHERE header_rows = 1
)
