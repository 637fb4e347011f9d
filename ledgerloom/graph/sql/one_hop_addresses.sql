SELECT address, o.src AS tx_vid, o.dst AS neighbor_vid, edge_rank, value
FROM (SELECT DISTINCT address, dst FROM address_requests JOIN input_to_tx ON src = 'addr:' || address) paid
JOIN tx_to_output o ON o.src = paid.dst
