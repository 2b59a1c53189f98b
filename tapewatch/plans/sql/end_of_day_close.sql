-- uses: fills
WITH booked AS (
    SELECT * FROM fills WHERE fixlog_session IS NOT NULL AND sign IS NOT NULL AND notional > 0
), to_date AS (
    SELECT booked.*, today FROM booked
    JOIN (SELECT DISTINCT log_date AS today FROM booked) ON log_date <= today
), prices AS (
    SELECT symbol, today, last(price ORDER BY ms, record_id) AS close_price
    FROM to_date GROUP BY symbol, today
), positions AS (
    SELECT fixlog_session, symbol, today,
           sum(if(log_date < today, sign * quantity, 0))::BIGINT AS open_quantity,
           sum(sign * quantity)::BIGINT AS close_quantity,
           sum(if(log_date = today, if(sign = 1, -notional, notional), 0)) AS cash
    FROM to_date GROUP BY fixlog_session, symbol, today
    HAVING open_quantity <> 0 OR max(log_date) = today
)
SELECT fixlog_session, symbol, today AS log_date, open_quantity, close_quantity, close_price,
       cash::DECIMAL(28, 2) AS cash_flow,
       (close_quantity * close_price::DECIMAL(38, 2))::DECIMAL(38, 2) AS market_value,
       (cash + market_value - lag(market_value, 1, 0) OVER account)::DECIMAL(38, 2) AS day_pnl
FROM positions JOIN prices USING (symbol, today)
WINDOW account AS (PARTITION BY fixlog_session, symbol ORDER BY today)
