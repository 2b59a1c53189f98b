-- uses: fills
SELECT symbol, date_trunc('minute', log_time) AS bar_start,
       first(price ORDER BY ms, record_id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY ms, record_id) AS close_price,
       count(*) AS fills, sum(quantity)::BIGINT AS volume,
       sum(notional)::DECIMAL(28, 2) AS notional, sum(notional)::DOUBLE / sum(quantity) AS vwap
FROM fills WHERE notional > 0 GROUP BY ALL
