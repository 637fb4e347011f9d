SELECT DISTINCT i.src AS from_vid, i.dst AS tx_vid, o.dst AS to_vid
FROM input_to_tx i JOIN tx_to_output o ON o.src = i.dst
