-- uses: decoded_table
SELECT * EXCLUDE (origin) FROM decoded_table WHERE origin = 'stream'
