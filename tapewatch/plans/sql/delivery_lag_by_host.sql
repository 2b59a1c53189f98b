-- uses: deliveries
WITH lags AS (
    SELECT CASE WHEN contains(fixlog_session, '@')
                THEN fixlog_session[strpos(fixlog_session, '@') + 1:] END AS host,
           date_trunc('hour', epoch_ms(arrived_ms)) AS arrival_hour, arrived_ms - ms AS lag
    FROM deliveries WHERE ms IS NOT NULL
)
SELECT host, arrival_hour, count(*) AS deliveries,
       list(lag ORDER BY lag)[ceil(0.5 * count(*))::BIGINT] AS p50_ms,
       list(lag ORDER BY lag)[ceil(0.99 * count(*))::BIGINT] AS p99_ms,
       max(lag) AS max_ms, count(*) FILTER (lag < 0) AS ahead,
       count(*) FILTER (lag > 1000) AS over_buffer, count(*) FILTER (lag > 10000) AS late
FROM lags GROUP BY ALL
