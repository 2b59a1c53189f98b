-- uses: decoded
WITH lines AS (
    SELECT l.*, d.log_time,
           lag(d.log_time IGNORE NULLS)
               OVER (PARTITION BY host, file_name ORDER BY line_no, line_id)
               AS time_before
    FROM split_lines AS l JOIN decoded AS d ON d.record_id = l.line_id AND d.origin LIKE '%files'
)
SELECT host, file_name, shipped, count(*) AS line_count,
       sum(strlen(log_line) + 1)::BIGINT AS file_bytes, count(log_time) AS timed_lines,
       count(DISTINCT fixlog_session) FILTER (log_time IS NOT NULL AND fixlog_session <> '')
           AS sessions,
       min(log_time) AS first_time, max(log_time) AS last_time,
       count(*) FILTER (log_time < time_before) AS backward_steps
FROM lines GROUP BY ALL
