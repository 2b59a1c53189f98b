-- uses: deliveries
WITH rules AS (
    SELECT window_ms::BIGINT AS window_ms,
           unnest([250000000, 500000000, 1000000000, 2000000000, 5000000000]) AS threshold
    FROM (VALUES (10000), (60000), (300000)) AS windows (window_ms)
), tried AS (
    SELECT symbol, ms, log_time, notional, unnest([10000, 60000, 300000]) AS span
    FROM deliveries WHERE kind = 'D' AND ms IS NOT NULL
), sums AS (
    SELECT coalesce(symbol, '') AS name, log_time, span,
           sum(notional) OVER (PARTITION BY span, symbol ORDER BY ms RANGE span PRECEDING) AS total
    FROM tried
)
SELECT window_ms, threshold, count(name) AS alerts, count(DISTINCT name) AS symbols,
       count(DISTINCT name || date_trunc('minute', log_time)) AS symbol_minutes
FROM rules LEFT JOIN sums ON span = window_ms AND total > threshold GROUP BY ALL
