-- The tickets that can be logged, numbered within their session.
SELECT *, row_number() OVER (PARTITION BY pid, host ORDER BY order_ms, order_id) AS seq
FROM order_tickets
WHERE order_ms >= 0 AND order_ms < epoch_ms(TIMESTAMP '3000-01-01')
  AND regexp_full_match(COLUMNS(['pid', 'host', 'symbol']), '[^|\x00-\x20]+')
  AND COLUMNS(*) IS NOT NULL
