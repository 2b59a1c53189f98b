-- uses: messages
WITH rates AS (
    SELECT fixlog_session, log_time, count(*) OVER one_second AS second_msgs,
           sum(size) OVER one_second AS second_bytes, count(*) OVER one_minute AS minute_msgs
    FROM messages WHERE ms IS NOT NULL
    WINDOW one_second AS (PARTITION BY fixlog_session ORDER BY ms RANGE 999 PRECEDING),
           one_minute AS (PARTITION BY fixlog_session ORDER BY ms RANGE 59999 PRECEDING)
)
SELECT fixlog_session, max(second_msgs) AS peak_second_msgs,
       first(log_time ORDER BY second_msgs DESC, log_time) AS peak_second_end,
       max(second_bytes)::BIGINT AS peak_second_bytes, max(minute_msgs) AS peak_minute_msgs
FROM rates GROUP BY fixlog_session
