-- uses: printable
SELECT order_id, lag(order_id) OVER alike AS earlier_order_id,
       order_ms - lag(order_ms) OVER alike AS gap_ms, pid, host, symbol, quantity, price, side_code
FROM printable
WINDOW alike AS (
    PARTITION BY pid, host, symbol, quantity, price, side_code ORDER BY order_ms, order_id)
QUALIFY gap_ms <= 1000
