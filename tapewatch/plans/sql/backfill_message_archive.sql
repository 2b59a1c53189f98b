-- uses: decoded
SELECT fixlog_timestamp, fixlog_session, fixlog_message, log_date,
       arg_min(origin, list_position(['stream', 'records', 'files'], origin)) AS origin
FROM decoded
WHERE origin <> 'other files' AND COLUMNS(['ms', 'fixlog_session', 'fixlog_message']) IS NOT NULL
GROUP BY ALL
