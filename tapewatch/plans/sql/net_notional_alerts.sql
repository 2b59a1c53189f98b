-- uses: deliveries
SELECT record_id, symbol, log_time,
       (sum(if(sign = 1, notional, 0)) OVER frame)::DECIMAL(28, 2) AS buy_notional,
       (sum(if(sign = -1, notional, 0)) OVER frame)::DECIMAL(28, 2) AS sell_notional,
       (buy_notional - sell_notional)::DECIMAL(28, 2) AS net_notional
FROM deliveries WHERE kind = 'D' AND COLUMNS(['ms', 'notional', 'sign']) IS NOT NULL
WINDOW frame AS (PARTITION BY symbol ORDER BY ms RANGE 60000 PRECEDING)
QUALIFY abs(net_notional) > 1000000000
