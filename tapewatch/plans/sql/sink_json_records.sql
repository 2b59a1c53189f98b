SELECT fixlog_timestamp, fixlog_session, fixlog_message FROM fix_envelopes
