-- uses: split_lines
SELECT line_id, fixlog_timestamp, fixlog_session, fixlog_message FROM split_lines WHERE shipped
