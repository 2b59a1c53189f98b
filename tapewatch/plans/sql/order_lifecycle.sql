-- uses: answered
SELECT record_id, fixlog_session, tag_11 AS client_order_id, symbol, notional,
       log_time AS order_time, answers, status, reply_record_id, latency_ms
FROM answered
