-- uses: deliveries
WITH gaps AS (
    SELECT *, ms - lag(ms) OVER (PARTITION BY fixlog_session ORDER BY ms) AS gap
    FROM deliveries WHERE abs(arrived_ms - ms) <= 10000 AND fixlog_session IS NOT NULL
), stretches AS (
    SELECT *,
           count(*) FILTER (gap > 30000) OVER (PARTITION BY fixlog_session ORDER BY ms) AS stretch
    FROM gaps
)
SELECT fixlog_session, min(log_time) AS start_time, max(log_time) AS end_time,
       count(*) AS total_msgs, sum(size)::BIGINT AS total_bytes,
       count(*) FILTER (tag_35 = '5') > 0 AS logged_out
FROM stretches GROUP BY fixlog_session, stretch
