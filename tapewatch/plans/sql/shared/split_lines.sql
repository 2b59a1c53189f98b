-- Every line of the log folders, cut at its first two spaces.
SELECT * EXCLUDE (parts),
       starts_with(file_name, 'fix.log.') AS shipped,
       parts[1] AS fixlog_timestamp,
       parts[2] AS fixlog_session,
       CASE WHEN len(parts) > 2 THEN array_to_string(parts[3:], ' ') END AS fixlog_message
FROM (SELECT *, string_split(log_line, ' ') AS parts FROM fix_log_lines)
