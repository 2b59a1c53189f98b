-- uses: answered
WITH loaded AS (
    SELECT fixlog_session[strpos(fixlog_session, '@') + 1:] AS host, latency_ms,
           count(*) OVER (PARTITION BY fixlog_session ORDER BY ms RANGE 1000 PRECEDING) AS orders
    FROM answered WHERE contains(fixlog_session, '@')
)
SELECT host, count(*) AS samples, avg(orders) AS mean_load, avg(latency_ms) AS mean_latency_ms,
       CASE WHEN min(orders) < max(orders) THEN regr_intercept(latency_ms, orders) END AS base_ms,
       CASE WHEN min(orders) < max(orders) THEN regr_slope(latency_ms, orders) END AS ms_per_order
FROM loaded WHERE latency_ms <= 1000 GROUP BY host
