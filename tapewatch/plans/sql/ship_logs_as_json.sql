-- uses: split_lines
SELECT fixlog_timestamp, fixlog_session, fixlog_message FROM split_lines WHERE shipped
