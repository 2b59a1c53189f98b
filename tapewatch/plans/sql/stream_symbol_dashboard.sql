-- uses: deliveries
SELECT symbol, date_trunc('minute', log_time) - to_minutes(back) AS window_start,
       count(*) FILTER (kind = 'D') AS new_orders, count(*) FILTER (kind = '8') AS fills,
       count(*) FILTER (kind = 'j') AS rejects,
       coalesce(sum(notional) FILTER (kind = 'D'), 0)::DECIMAL(28, 2) AS ordered_notional,
       coalesce(sum(notional) FILTER (kind = '8'), 0)::DECIMAL(28, 2) AS filled_notional
FROM (SELECT symbol, log_time, kind, notional, unnest(range(5)) AS back FROM deliveries)
WHERE kind IN ('D', '8', 'j') AND log_time IS NOT NULL GROUP BY ALL
