-- Each step decides the next ticket of every symbol and carries its window's accepted tickets.
WITH RECURSIVE tickets AS (
    SELECT order_id, symbol, order_ms,
           (price::DECIMAL(28, 2) * quantity)::DECIMAL(28, 2) AS notional,
           row_number() OVER (PARTITION BY symbol ORDER BY order_ms, order_id) AS place
    FROM order_tickets
    WHERE symbol IS NOT NULL AND order_ms IS NOT NULL AND quantity > 0 AND price > 0
), steps AS (
    SELECT symbol, place, []::STRUCT(ms BIGINT, amount DECIMAL(28, 2))[] AS held
    FROM tickets WHERE place = 1
    UNION ALL
    SELECT t.symbol, t.place + 1,
           list_filter(
               if(coalesce(list_sum([h.amount FOR h IN held]), 0) + t.notional <= 1000000000,
                  list_append(held, {'ms': t.order_ms, 'amount': t.notional}), held),
               lambda h: h.ms >= upcoming.order_ms - 60000)
    FROM steps JOIN tickets AS t USING (symbol, place)
    JOIN tickets AS upcoming ON upcoming.symbol = t.symbol AND upcoming.place = t.place + 1
)
SELECT order_id, symbol, notional,
       coalesce(list_sum([h.amount FOR h IN held]), 0)::DECIMAL(28, 2) AS used_notional,
       used_notional + notional <= 1000000000 AS accepted
FROM tickets JOIN steps USING (symbol, place)
