SELECT i.src AS from_vid, o.dst AS to_vid, count(DISTINCT o.src) AS tx_count,
    coalesce(sum(value), 0) AS received_value
FROM (SELECT DISTINCT src, dst FROM input_to_tx) i JOIN tx_to_output o ON o.src = i.dst AND o.dst <> i.src
GROUP BY ALL
