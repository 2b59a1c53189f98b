-- uses: decoded_table
SELECT record_id, "Notional" FROM decoded_table WHERE origin = 'stream'
