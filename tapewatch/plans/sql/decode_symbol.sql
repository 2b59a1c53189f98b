-- uses: decoded_table
SELECT record_id, "Symbol" FROM decoded_table WHERE origin = 'stream'
