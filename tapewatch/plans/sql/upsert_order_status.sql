-- uses: deliveries
SELECT fixlog_session, log_date, if(kind = 'D', tag_11, tag_41) AS client_order_id,
       CASE kind WHEN 'D' THEN 'open' WHEN '8' THEN 'filled' ELSE 'rejected' END AS status,
       log_time AS status_time, min(log_time) FILTER (kind = 'D') OVER day_order AS order_time,
       symbol, quantity, price
FROM deliveries
WHERE kind IN ('D', '8', 'j') AND ms IS NOT NULL AND fixlog_session IS NOT NULL
  AND client_order_id IS NOT NULL
WINDOW day_order AS (PARTITION BY fixlog_session, log_date, client_order_id)
QUALIFY row_number() OVER (day_order ORDER BY kind = 'D', ms DESC, record_id DESC) = 1
