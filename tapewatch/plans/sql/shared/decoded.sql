-- The envelopes of all three sources, told apart by origin, with their decoded fields.
-- uses: split_lines, parsed_records
WITH envelopes AS (
    SELECT 'stream' AS origin, record_id, arrived_at,
           fixlog_timestamp, fixlog_session, fixlog_message
    FROM fix_envelopes
    UNION ALL
    SELECT 'records', record_id, arrived_at, fixlog_timestamp, fixlog_session, fixlog_message
    FROM parsed_records WHERE NOT malformed
    UNION ALL
    SELECT if(shipped, 'files', 'other files'), line_id, NULL,
           fixlog_timestamp, fixlog_session, fixlog_message
    FROM split_lines
), fields AS (
    SELECT *,
           CASE WHEN regexp_full_match(
                    fixlog_timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}')
                 AND NOT starts_with(fixlog_timestamp, '0000')
                THEN try_cast(left(fixlog_timestamp, 23) AS TIMESTAMP) END AS log_time,
           regexp_extract(fixlog_message, '\|35=([0-9A-Za-z])\|', 1) AS kind,
           regexp_extract(fixlog_message, '\|54=([0-9A-Z])\|', 1) AS side_code,
           nullif(regexp_extract(fixlog_message, '\|55=([A-Z.]+)\|', 1), '') AS symbol,
           nullif(regexp_extract(fixlog_message, '\|58=([A-Za-z.]+)\|', 1), '') AS free_text,
           try_cast(regexp_extract(fixlog_message, '\|38=([0-9]+)\|', 1) AS INTEGER) AS quantity,
           try_cast(regexp_extract(fixlog_message, '\|44=([0-9]*[.]*[0-9]*)\|', 1)
                    AS DECIMAL(18, 2)) AS price,
           nullif(regexp_extract(fixlog_message, '\|11=([^|]+)\|', 1), '') AS tag_11,
           nullif(regexp_extract(fixlog_message, '\|17=([^|]+)\|', 1), '') AS tag_17,
           nullif(regexp_extract(fixlog_message, '\|34=([^|]+)\|', 1), '') AS tag_34,
           nullif(regexp_extract(fixlog_message, '\|35=([^|]+)\|', 1), '') AS tag_35,
           nullif(regexp_extract(fixlog_message, '\|41=([^|]+)\|', 1), '') AS tag_41,
           nullif(regexp_extract(fixlog_message, '\|49=([^|]+)\|', 1), '') AS sender,
           coalesce(regexp_extract(fixlog_message, '\|43=([^|]+)\|', 1) = 'Y', false) AS resend
    FROM envelopes
)
SELECT *,
       epoch_ms(log_time) AS ms,
       log_time::DATE AS log_date,
       epoch_us(arrived_at) // 1000 AS arrived_ms,
       CASE kind WHEN 'D' THEN 'NewOrderSingle' WHEN '8' THEN 'Execution'
                 WHEN 'j' THEN 'BusinessReject' ELSE 'Other' END AS message_type,
       CASE side_code WHEN '1' THEN 'Buy' WHEN '2' THEN 'Sell' ELSE 'Other' END AS side,
       CASE side_code WHEN '1' THEN 1 WHEN '2' THEN -1 END AS sign,
       try_cast(price::DECIMAL(28, 2) * quantity AS DECIMAL(18, 2)) AS notional,
       CASE WHEN regexp_full_match(tag_34, '\d{1,18}') THEN try_cast(tag_34 AS BIGINT) END AS seq,
       28 + coalesce(length(fixlog_message), 0) AS size
FROM fields
