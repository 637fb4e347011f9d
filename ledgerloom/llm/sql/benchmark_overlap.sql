WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, is_item, doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id, NULL AS item_id, text FROM documents
        UNION ALL
        SELECT true, NULL, item_id::VARCHAR, text FROM benchmark
    )
),
stretches AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT number, is_item, item_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
),
hits AS (
    SELECT doc.number, item.item_id, unnest(range(doc.place, doc.place + 10)) AS place
    FROM stretches AS doc JOIN stretches AS item USING (ahead)
    WHERE item.is_item AND NOT doc.is_item AND len(ahead) = 10
    UNION ALL
    SELECT doc.number, item.item_id, unnest(range(doc.place, doc.place + len(item.ahead)))
    FROM stretches AS doc JOIN stretches AS item USING (word)
    WHERE item.is_item AND NOT doc.is_item AND item.place = 1 AND len(item.ahead) < 10
      AND doc.ahead[1:len(item.ahead)] = item.ahead
),
totals AS (
    SELECT number, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY number
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, totals.number IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals ON texts.number = totals.number
WHERE NOT is_item
