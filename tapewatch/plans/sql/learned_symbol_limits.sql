-- uses: messages
WITH totals AS (
    SELECT symbol, log_date,
           sum(notional) OVER (PARTITION BY symbol ORDER BY ms RANGE 60000 PRECEDING) AS total
    FROM messages WHERE kind = 'D' AND COLUMNS(['ms', 'symbol', 'notional']) IS NOT NULL
), limits AS (
    SELECT d.symbol, d.log_date, count(total) AS training_orders,
           if(count(total) < 20, 1000000000,
              list(total ORDER BY total)[ceil(0.99 * count(total))::BIGINT])::DECIMAL(28, 2)
               AS notional_limit
    FROM (SELECT DISTINCT symbol, log_date FROM totals) AS d
    LEFT JOIN totals AS t ON t.symbol = d.symbol AND t.log_date < d.log_date
    GROUP BY ALL
)
SELECT limits.*, count(*) AS new_orders, count(*) FILTER (total > notional_limit) AS learned_alerts,
       count(*) FILTER (total > 1000000000) AS flat_alerts
FROM limits JOIN totals USING (symbol, log_date) GROUP BY ALL
