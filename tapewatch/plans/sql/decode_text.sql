-- uses: decoded_table
SELECT record_id, "Text" FROM decoded_table WHERE origin = 'stream'
