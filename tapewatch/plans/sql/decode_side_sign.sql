-- uses: decoded_table
SELECT record_id, "SideSign" FROM decoded_table WHERE origin = 'stream'
