-- uses: fills
SELECT b.record_id AS buy_record_id, s.record_id AS sell_record_id,
       fixlog_session, symbol, quantity,
       s.ms - b.ms AS gap_ms
FROM fills AS b JOIN fills AS s USING (fixlog_session, symbol, quantity)
WHERE b.sign = 1 AND s.sign = -1 AND quantity > 0 AND abs(s.ms - b.ms) <= 5000
