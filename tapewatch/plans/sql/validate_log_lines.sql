-- uses: decoded
SELECT line_id, host, file_name, line_no,
       CASE WHEN log_line = '' THEN 'blank'
            WHEN log_line NOT LIKE '% % %' THEN 'too_few_pieces'
            WHEN log_time IS NULL THEN 'bad_time'
            WHEN NOT regexp_full_match(fixlog_session, '\d+@.+') THEN 'bad_session'
            WHEN fixlog_message NOT LIKE '8=%' THEN 'bad_start'
            WHEN NOT regexp_full_match(right(fixlog_message, 8), '\|10=\d{3}\|') THEN 'bad_end'
            WHEN regexp_matches(left(fixlog_message, -1), '\|10=\d{3}\|') THEN 'glued' END AS reason
FROM fix_log_lines JOIN decoded ON record_id = line_id AND origin = 'files'
WHERE reason IS NOT NULL
