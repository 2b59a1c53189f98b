-- uses: deliveries
SELECT fixlog_session, sender, log_date,
       lag(seq) OVER (PARTITION BY fixlog_session, sender, log_date ORDER BY seq) + 1
           AS first_missing,
       seq - 1 AS last_missing, last_missing - first_missing + 1 AS missing
FROM deliveries WHERE COLUMNS(['ms', 'fixlog_session', 'sender', 'seq']) IS NOT NULL
QUALIFY missing > 0
