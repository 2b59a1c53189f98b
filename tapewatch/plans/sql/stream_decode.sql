-- uses: decoded_table
SELECT * EXCLUDE (origin, record_id) FROM decoded_table WHERE origin = 'stream'
