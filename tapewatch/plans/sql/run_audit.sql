-- uses: messages
WITH runs AS (
    SELECT *, pid || '@' || left(node_name, -13)[4:] AS fixlog_session,
           epoch_us(started_at) // 1000 AS start_ms
    FROM session_runs
), owned AS (
    SELECT run_id, kind, ms
    FROM messages JOIN runs USING (fixlog_session) WHERE start_ms <= ms
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY start_ms DESC, run_id) = 1
)
SELECT run_id, fixlog_session, count(*) FILTER (kind = 'D') AS new_orders,
       count(*) FILTER (kind = '8') AS fills, count(*) FILTER (kind = 'j') AS rejects,
       count(*) FILTER (ms - start_ms > coalesce(run_minutes, 10)::BIGINT * 60000) AS overtime,
       least(greatest(coalesce(reject_rate, 0) / 101, 0), 1) AS expected_reject_share,
       rejects / nullif(fills + rejects, 0) AS reject_share
FROM runs LEFT JOIN owned USING (run_id)
GROUP BY run_id, fixlog_session, reject_rate
