-- uses: payloads
SELECT order_id, unnest(['order', 'reply']) AS leg,
       unnest([order_time, reply_time]) AS fixlog_timestamp, fixlog_session,
       unnest(list_transform([new_order, fill], lambda payload:
           format('8=FIX4.4|9={}|{}10=000|', length(payload), payload))) AS fixlog_message
FROM payloads
