-- uses: decoded
WITH executions AS (
    SELECT DISTINCT fixlog_session, log_date, tag_17, symbol, sign, quantity, price, notional
    FROM decoded WHERE origin = 'records' AND kind = '8' AND notional > 0
)
SELECT fixlog_session, symbol, count(*) AS executions, sum(sign * quantity)::BIGINT AS net_quantity,
       sum(if(sign = 1, notional, -notional))::DECIMAL(28, 2) AS net_notional,
       sum(notional)::DECIMAL(28, 2) AS gross_notional
FROM executions WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
