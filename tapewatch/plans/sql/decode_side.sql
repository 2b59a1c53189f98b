-- uses: decoded_table
SELECT record_id, "Side" FROM decoded_table WHERE origin = 'stream'
