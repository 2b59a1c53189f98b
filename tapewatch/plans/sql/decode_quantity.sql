-- uses: decoded_table
SELECT record_id, "Quantity" FROM decoded_table WHERE origin = 'stream'
