-- Each distinct, timed new order with its earliest answer within a minute.
-- uses: messages
SELECT o.*, count(r.record_id) OVER (PARTITION BY o.record_id) AS answers,
       CASE r.kind WHEN '8' THEN 'filled' WHEN 'j' THEN 'rejected' ELSE 'unanswered' END AS status,
       r.record_id AS reply_record_id, r.ms - o.ms AS latency_ms
FROM (SELECT * FROM messages WHERE kind = 'D' AND ms IS NOT NULL) AS o
LEFT JOIN (SELECT * FROM messages WHERE kind IN ('8', 'j')) AS r
       ON r.fixlog_session = o.fixlog_session AND r.tag_41 = o.tag_11
      AND r.ms BETWEEN o.ms AND o.ms + 60000
QUALIFY row_number() OVER (PARTITION BY o.record_id ORDER BY r.ms, r.record_id) = 1
