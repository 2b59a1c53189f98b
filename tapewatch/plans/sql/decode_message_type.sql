-- uses: decoded_table
SELECT record_id, "MessageType" FROM decoded_table WHERE origin = 'stream'
