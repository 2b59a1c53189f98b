-- uses: messages, frames
WITH restated AS (
    SELECT record_id,
           sum(notional) OVER (PARTITION BY symbol ORDER BY ms RANGE 60000 PRECEDING) AS total
    FROM messages WHERE kind = 'D' AND ms IS NOT NULL
)
SELECT record_id, symbol, coalesce(gross_notional, 0) AS live_notional,
       coalesce(total, 0)::DECIMAL(28, 2) AS restated_notional,
       CASE WHEN live_notional <= 1000000000 THEN 'missed'
            WHEN restated_notional <= 1000000000 THEN 'false_alarm' ELSE 'confirmed' END AS verdict
FROM restated JOIN frames USING (record_id)
WHERE basis = 'arrival' AND greatest(live_notional, restated_notional) > 1000000000
