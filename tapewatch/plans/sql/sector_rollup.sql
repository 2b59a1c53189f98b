-- uses: messages, tickers
WITH sectors AS (
    SELECT symbol, regexp_extract(arg_min(csv_line, line_no), ',.*,([^,]*)$', 1) AS named
    FROM tickers GROUP BY symbol
), placed AS (
    SELECT *, coalesce(nullif(named, ''), 'Unknown') AS sector
    FROM messages LEFT JOIN sectors USING (symbol)
    WHERE kind IN ('D', '8', 'j') AND ms IS NOT NULL AND symbol IS NOT NULL AND NOT resend
)
SELECT log_date,
       CASE grouping(sector, symbol) WHEN 0 THEN 'symbol' WHEN 1 THEN 'sector' ELSE 'total' END
           AS grain,
       sector, symbol, count(*) FILTER (kind = 'D') AS new_orders,
       coalesce(sum(notional) FILTER (kind = 'D'), 0)::DECIMAL(28, 2) AS ordered_notional,
       coalesce(sum(notional) FILTER (kind = '8'), 0)::DECIMAL(28, 2) AS filled_notional,
       coalesce(sum(notional) FILTER (kind = 'j'), 0)::DECIMAL(28, 2) AS rejected_notional
FROM placed GROUP BY log_date, ROLLUP (sector, symbol)
