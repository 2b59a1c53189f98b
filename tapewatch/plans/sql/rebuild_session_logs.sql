-- uses: messages
SELECT fixlog_session,
       row_number() OVER (PARTITION BY fixlog_session ORDER BY ms, record_id) AS line_no,
       fixlog_timestamp || ' ' || fixlog_session || ' ' || fixlog_message AS log_line
FROM messages
WHERE ms IS NOT NULL AND fixlog_session <> '' AND NOT regexp_matches(log_line, '[\r\n]')
