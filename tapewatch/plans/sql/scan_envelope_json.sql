-- uses: parsed_records
SELECT record_id, fixlog_timestamp, fixlog_session, fixlog_message
FROM parsed_records WHERE NOT malformed
