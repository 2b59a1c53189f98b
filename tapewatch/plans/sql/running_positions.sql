-- uses: fills
SELECT record_id, fixlog_session, symbol, log_time,
       (sum(sign * quantity) OVER account)::BIGINT AS net_quantity,
       (sum(if(sign = 1, -notional, notional)) OVER account)::DECIMAL(28, 2) AS cash
FROM fills WHERE fixlog_session IS NOT NULL AND sign IS NOT NULL AND notional > 0
WINDOW account AS (PARTITION BY fixlog_session, symbol ORDER BY ms, record_id)
