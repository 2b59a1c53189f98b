-- uses: answered
WITH moments AS (
    SELECT a.fixlog_session, a.log_time, count(*) AS open_orders,
           coalesce(sum(b.notional), 0) AS open_notional
    FROM answered AS a JOIN answered AS b
      ON a.fixlog_session = b.fixlog_session
     AND a.ms BETWEEN b.ms AND b.ms + coalesce(b.latency_ms, 60000)
    GROUP BY a.record_id, a.fixlog_session, a.log_time
)
SELECT fixlog_session, max(open_orders) AS peak_open_orders,
       max(open_notional)::DECIMAL(28, 2) AS peak_open_notional,
       first(log_time ORDER BY open_notional DESC, log_time) AS peak_time
FROM moments GROUP BY fixlog_session
