-- uses: parsed_records
SELECT DISTINCT record_id,
       CASE WHEN malformed THEN 'malformed'
            WHEN fixlog_timestamp || fixlog_session || fixlog_message IS NULL THEN 'incomplete'
            ELSE 'ok' END AS status,
       fixlog_timestamp, fixlog_session, fixlog_message
FROM parsed_records
