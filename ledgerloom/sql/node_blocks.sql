SELECT fetch_seq, height, b FROM parsed_replies WHERE usable
QUALIFY row_number() OVER (PARTITION BY height ORDER BY fetch_seq DESC) = 1
