-- uses: deliveries
SELECT fixlog_session,
       strftime(min(log_time), '%Y-%m-%dT%H:%M:%S.%g') AS start_time,
       strftime(max(log_time), '%Y-%m-%dT%H:%M:%S.%g') AS end_time,
       count(*) AS total_msgs,
       (max(ms) - min(ms)) / 1000 AS total_seconds,
       total_msgs / nullif(total_seconds, 0) AS msgs_per_sec,
       sum(size)::BIGINT AS total_bytes,
       avg(size) AS avg_msg_size
FROM deliveries GROUP BY fixlog_session
