-- uses: deliveries
WITH on_time AS (SELECT * FROM deliveries WHERE abs(arrived_ms - ms) <= 10000)
SELECT fixlog_session, tag_11 AS client_order_id, log_time AS order_time, max(notional) AS notional
FROM on_time AS o
WHERE kind = 'D' AND fixlog_session IS NOT NULL AND tag_11 IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM on_time AS r
    WHERE r.kind IN ('8', 'j') AND r.fixlog_session = o.fixlog_session AND r.tag_41 = o.tag_11
      AND r.ms BETWEEN o.ms AND o.ms + 5000)
GROUP BY ALL
