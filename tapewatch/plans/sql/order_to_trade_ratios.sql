-- uses: messages
SELECT fixlog_session, log_date, count(*) FILTER (kind = 'D') AS new_orders,
       count(*) FILTER (kind = 'G') AS replaces, count(*) FILTER (kind = 'F') AS cancels,
       count(*) FILTER (kind = '8') AS fills,
       (new_orders + replaces + cancels) / nullif(fills, 0) AS requests_per_fill
FROM messages
WHERE kind IN ('D', 'G', 'F', '8') AND ms IS NOT NULL AND fixlog_session IS NOT NULL AND NOT resend
GROUP BY fixlog_session, log_date
