-- uses: framed
SELECT record_id, '8=FIX4.4|9=' || length(payload) || '|' || payload || '10=000|' AS fixlog_message
FROM framed
