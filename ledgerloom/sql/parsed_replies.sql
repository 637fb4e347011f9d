-- Amounts are read with more places than they keep; the views on top of this one apply the half-even rule.
SELECT fetch_seq, height, b, coalesce(
    list_count([b.hash, b.versionHex, b.merkleroot, b.bits, b.chainwork]) = 5
    AND list_count([b.confirmations, b.height, b.version, b.time, b.mediantime, b.nonce, b.nTx]) = 7
    AND list_count([b.strippedsize, b.size, b.weight, b.difficulty]) = 4
    AND len(list_filter(b.tx, lambda t: (
        list_count([t.txid, t.hash, t.hex]) = 3
        AND list_count([t.version, t.size, t.vsize, t.weight, t.locktime]) = 5
        AND t.vin IS NOT NULL
        AND len(list_filter(t.vout, lambda o: o.value IS NULL OR o.n IS NULL)) = 0
    ) IS NOT TRUE)) = 0, false) AS usable
FROM (
    SELECT fetch_seq, height, json_transform(CASE WHEN json_valid(doc) THEN doc END, '{
        "hash": "TEXT", "confirmations": "BIGINT", "height": "BIGINT", "version": "INT", "versionHex": "TEXT",
        "merkleroot": "TEXT", "time": "BIGINT", "mediantime": "BIGINT", "nonce": "BIGINT", "bits": "TEXT",
        "target": "TEXT", "difficulty": "DOUBLE", "chainwork": "TEXT", "nTx": "BIGINT",
        "previousblockhash": "TEXT", "nextblockhash": "TEXT",
        "strippedsize": "BIGINT", "size": "BIGINT", "weight": "BIGINT",
        "tx": [{
            "txid": "TEXT", "hash": "TEXT", "version": "INT", "size": "BIGINT", "vsize": "BIGINT",
            "weight": "BIGINT", "locktime": "BIGINT", "fee": "TEXT", "hex": "TEXT",
            "vin": [{
                "txid": "TEXT", "vout": "BIGINT", "txinwitness": ["TEXT"],
                "prevout": {"value": "TEXT", "scriptPubKey": {"address": "TEXT"}}
            }],
            "vout": [{"value": "TEXT", "n": "BIGINT", "scriptPubKey": {"address": "TEXT", "type": "TEXT"}}]
        }]
    }') AS b
    FROM node_replies
)
