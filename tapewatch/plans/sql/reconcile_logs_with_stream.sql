-- uses: decoded
WITH seen AS (
    SELECT fixlog_session, count(*) FILTER (origin = 'files') AS on_disk,
           count(*) FILTER (origin = 'stream') AS delivered
    FROM decoded
    WHERE origin IN ('files', 'stream')
      AND COLUMNS(['ms', 'fixlog_session', 'fixlog_message']) IS NOT NULL
    GROUP BY fixlog_timestamp, fixlog_session, fixlog_message
)
SELECT fixlog_session, count(*) FILTER (on_disk > 0 AND delivered > 0) AS in_both,
       count(*) FILTER (delivered = 0) AS only_in_files,
       count(*) FILTER (on_disk = 0) AS only_in_stream,
       (sum(delivered) - count(*) FILTER (delivered > 0))::BIGINT AS extra_deliveries,
       CASE WHEN sum(on_disk) = 0 THEN 'no_file' WHEN sum(delivered) = 0 THEN 'never_shipped'
            WHEN min(delivered) = 0 THEN 'lost_lines' ELSE 'complete' END AS status
FROM seen GROUP BY fixlog_session
