-- uses: breaches
WITH peaks AS (
    SELECT * FROM breaches
    QUALIFY row_number() OVER (
        PARTITION BY symbol, log_time::DATE ORDER BY gross_notional DESC, ms) = 1
)
SELECT p.symbol, p.log_time AS peak_time, o.fixlog_session, p.gross_notional AS peak_notional,
       count(*) AS new_orders, coalesce(sum(o.notional), 0)::DECIMAL(28, 2) AS notional,
       coalesce(sum(o.notional), 0) / p.gross_notional AS peak_share
FROM peaks AS p JOIN frames AS o
  ON o.basis = 'stream' AND o.symbol IS NOT DISTINCT FROM p.symbol
 AND o.ms BETWEEN p.ms - 60000 AND p.ms
GROUP BY 1, 2, 3, 4
