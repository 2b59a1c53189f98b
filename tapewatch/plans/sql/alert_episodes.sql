-- uses: breaches
WITH gaps AS (
    SELECT *, ms - lag(ms) OVER (PARTITION BY symbol ORDER BY ms) AS gap FROM breaches
), episodes AS (
    SELECT *, count(*) FILTER (gap > 60000) OVER (PARTITION BY symbol ORDER BY ms) AS episode
    FROM gaps
)
SELECT symbol, min(log_time) AS start_time, max(log_time) AS end_time, count(*) AS alerts,
       max(gross_notional) AS peak_notional,
       first(log_time ORDER BY gross_notional DESC, ms) AS peak_time
FROM episodes GROUP BY symbol, episode
