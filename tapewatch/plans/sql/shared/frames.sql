-- New orders with the totals of their trailing minute, under each choice of orders and clock.
-- uses: decoded, printable
WITH logged_tickets AS (
    SELECT order_id, order_ms + 1 AS ms,
           CASE WHEN regexp_full_match(symbol, '[A-Z.]+') THEN symbol END AS symbol,
           CASE WHEN quantity >= 0 THEN quantity END AS quantity,
           CASE WHEN price >= 0 THEN price::DECIMAL(28, 2) END AS price
    FROM printable
), new_orders AS (
    SELECT origin AS basis, record_id, fixlog_session, symbol, quantity, notional, arrived_ms, ms
    FROM decoded WHERE kind = 'D'
), clocked AS (
    SELECT * FROM new_orders WHERE ms IS NOT NULL
    UNION ALL
    SELECT * REPLACE ('on time' AS basis) FROM new_orders
    WHERE basis = 'stream' AND abs(arrived_ms - ms) <= 10000
    UNION ALL
    SELECT * REPLACE ('arrival' AS basis, arrived_ms AS ms) FROM new_orders WHERE basis = 'stream'
    UNION ALL
    SELECT 'tickets', order_id, NULL, symbol, quantity,
           try_cast(price * quantity AS DECIMAL(18, 2)), NULL, ms
    FROM logged_tickets
)
SELECT *, epoch_ms(ms) AS log_time,
       (sum(quantity) OVER frame)::BIGINT AS gross_quantity,
       (sum(notional) OVER frame)::DECIMAL(28, 2) AS gross_notional,
       count(*) OVER frame AS order_count,
       max(arrived_ms) OVER frame AS last_arrived_ms
FROM clocked
WINDOW frame AS (PARTITION BY basis, symbol ORDER BY ms RANGE 60000 PRECEDING)
