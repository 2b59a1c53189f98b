-- uses: messages
SELECT record_id, fixlog_session, log_time, count(*) OVER frame AS replies,
       count(*) FILTER (kind = 'j') OVER frame AS rejects
FROM messages
WHERE kind IN ('8', 'j') AND ms IS NOT NULL AND fixlog_session IS NOT NULL AND NOT resend
WINDOW frame AS (PARTITION BY fixlog_session ORDER BY ms RANGE 60000 PRECEDING)
QUALIFY kind = 'j' AND replies >= 20 AND rejects * 5 > replies
