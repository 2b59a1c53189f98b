-- uses: decoded_table
SELECT record_id, "Price" FROM decoded_table WHERE origin = 'stream'
