-- Every shipped record with its pieces under either naming.
SELECT record_id, arrived_at, object IS NULL AS malformed,
       coalesce(object ->> 'fixlog_timestamp', object ->> 'timestamp') AS fixlog_timestamp,
       coalesce(object ->> 'fixlog_session', object ->> 'session') AS fixlog_session,
       coalesce(object ->> 'fixlog_message', object ->> 'rawFix') AS fixlog_message
FROM (
    SELECT *,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END
               AS object
    FROM shipped_records
)
