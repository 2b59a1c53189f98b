-- uses: fills
WITH lots AS (
    SELECT fixlog_session, symbol, sign, quantity, price::DECIMAL(38, 2) AS price,
           (sum(quantity) OVER one_side)::BIGINT AS upto
    FROM fills WHERE fixlog_session IS NOT NULL AND sign IS NOT NULL AND notional > 0
    WINDOW one_side AS (PARTITION BY fixlog_session, symbol, sign ORDER BY ms, record_id)
), pairs AS (
    SELECT fixlog_session, symbol, s.price - b.price AS gain,
           least(b.upto, s.upto) - greatest(b.upto - b.quantity, s.upto - s.quantity) AS shares
    FROM lots AS b JOIN lots AS s USING (fixlog_session, symbol)
    WHERE b.sign = 1 AND s.sign = -1
), matched AS (
    SELECT fixlog_session, symbol, sum(shares) AS shares, sum(shares * gain) AS profit
    FROM pairs WHERE shares > 0 GROUP BY ALL
)
SELECT fixlog_session, symbol, coalesce(shares, 0)::BIGINT AS matched_quantity,
       coalesce(profit, 0)::DECIMAL(28, 2) AS realized_pnl,
       sum(sign * quantity)::BIGINT AS open_quantity,
       (sum(sign * quantity * price) + coalesce(profit, 0))::DECIMAL(28, 2) AS open_cost
FROM lots LEFT JOIN matched USING (fixlog_session, symbol)
GROUP BY fixlog_session, symbol, shares, profit
