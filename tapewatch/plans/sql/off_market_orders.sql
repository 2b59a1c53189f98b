-- uses: fills
SELECT o.record_id, o.symbol, o.price, f.record_id AS fill_record_id, f.price AS fill_price,
       (o.price - f.price) / f.price AS deviation
FROM messages AS o
JOIN fills AS f ON f.symbol = o.symbol AND f.ms BETWEEN o.ms - 300000 AND o.ms - 1
WHERE o.kind = 'D' AND NOT o.resend AND o.notional > 0 AND f.notional > 0
QUALIFY row_number() OVER (PARTITION BY o.record_id ORDER BY f.ms DESC, f.record_id DESC) = 1
    AND abs(o.price - f.price)::DECIMAL(28, 2) * 10 > f.price
