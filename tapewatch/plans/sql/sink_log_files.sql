-- uses: deliveries
SELECT fixlog_timestamp || ' ' || fixlog_session || ' ' || fixlog_message AS log_line
FROM deliveries
WHERE ms IS NOT NULL AND fixlog_session <> '' AND NOT regexp_matches(log_line, '[\r\n]')
