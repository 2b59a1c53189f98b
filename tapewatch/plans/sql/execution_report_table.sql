-- uses: messages
WITH reports AS (
    SELECT *, fixlog_message AS m, regexp_extract(m, '\|60=([^|]+)\|', 1) AS tag_60
    FROM messages WHERE kind = '8'
)
SELECT record_id, fixlog_session, symbol, sender,
       nullif(regexp_extract(m, '\|37=([^|]+)\|', 1), '') AS broker_order_id,
       tag_41 AS client_order_id, tag_17 AS exec_id,
       try_cast(regexp_extract(m, '\|32=(\d+)\|', 1) AS INTEGER) AS last_quantity,
       try_cast(regexp_extract(m, '\|14=(\d+)\|', 1) AS INTEGER) AS cum_quantity,
       try_cast(regexp_extract(m, '\|151=(\d+)\|', 1) AS INTEGER) AS leaves_quantity,
       try_cast(regexp_extract(m, '\|31=(\d*[.]*\d*)\|', 1) AS DECIMAL(18, 2)) AS last_price,
       try_cast(regexp_extract(m, '\|6=(\d*[.]*\d*)\|', 1) AS DECIMAL(18, 2)) AS avg_price,
       CASE WHEN regexp_full_match(tag_60, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}\.\d{1,6}')
             AND NOT starts_with(tag_60, '0000')
            THEN try_cast(left(tag_60, 23) AS TIMESTAMP) END AS transact_time,
       coalesce(regexp_extract(m, '\|39=([^|]+)\|', 1) = '2' AND leaves_quantity = 0
                AND last_quantity = quantity AND cum_quantity = quantity
                AND last_price = price AND avg_price = price, false) AS full_fill
FROM reports
