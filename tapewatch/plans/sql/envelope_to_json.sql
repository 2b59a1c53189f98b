-- uses: split_lines
SELECT line_id,
       to_json(struct_pack(fixlog_timestamp, fixlog_session, fixlog_message))::VARCHAR AS payload
FROM split_lines WHERE shipped
