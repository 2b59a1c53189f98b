-- uses: messages
WITH numbered AS (
    SELECT record_id, fixlog_session, sender, log_time,
           lag(seq) OVER (PARTITION BY fixlog_session, sender ORDER BY ms, seq, record_id)
               AS prev_seq,
           seq
    FROM messages
    WHERE COLUMNS(['ms', 'fixlog_session', 'sender', 'seq']) IS NOT NULL AND NOT resend
)
SELECT *,
       CASE WHEN seq > prev_seq THEN 'gap' WHEN seq = prev_seq THEN 'repeat'
            WHEN seq = 1 THEN 'reset' ELSE 'backward' END AS kind,
       if(seq > prev_seq, seq - prev_seq - 1, 0) AS missing
FROM numbered WHERE seq <> prev_seq + 1
