-- uses: answered
SELECT nullif(regexp_extract(fixlog_message, '\|56=([^|]+)\|', 1), '') AS broker, log_date,
       count(*) AS new_orders, count(*) FILTER (status = 'filled') AS filled,
       count(*) FILTER (status = 'rejected') AS rejected,
       count(*) FILTER (status = 'unanswered') AS unanswered, avg(latency_ms) AS mean_ms,
       list(latency_ms ORDER BY latency_ms)[ceil(0.5 * count(latency_ms))::BIGINT] AS p50_ms,
       list(latency_ms ORDER BY latency_ms)[ceil(0.99 * count(latency_ms))::BIGINT] AS p99_ms,
       max(latency_ms) AS max_ms
FROM answered GROUP BY ALL
