-- uses: payloads
WITH legs AS (
    SELECT order_id, 'order' AS leg, order_time AS fixlog_timestamp, fixlog_session,
           new_order AS payload
    FROM payloads
    UNION ALL
    SELECT order_id, 'reply', reply_time, fixlog_session, if(reject_draw < 10, reject, fill)
    FROM payloads
)
SELECT * EXCLUDE (payload),
       format('8=FIX4.4|9={}|{}10=000|', length(payload), payload) AS fixlog_message
FROM legs
