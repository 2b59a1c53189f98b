-- uses: messages
WITH totals AS (
    SELECT date_trunc('hour', log_time) AS hour_start, symbol, count(*) AS new_orders,
           sum(notional)::DECIMAL(28, 2) AS gross_notional
    FROM messages WHERE kind = 'D' AND ms IS NOT NULL AND symbol IS NOT NULL AND notional > 0
    GROUP BY ALL
)
SELECT hour_start,
       (row_number() OVER (one_hour ORDER BY gross_notional DESC, symbol))::INTEGER AS place,
       symbol, new_orders, gross_notional,
       gross_notional / sum(gross_notional) OVER one_hour AS hour_share
FROM totals WINDOW one_hour AS (PARTITION BY hour_start) QUALIFY place <= 10
