-- uses: messages
WITH sized AS (
    SELECT record_id, fixlog_session, quantity,
           quantile_disc(quantity, 0.5) OVER one_session AS usual_quantity
    FROM messages WHERE kind = 'D' AND fixlog_session IS NOT NULL AND quantity IS NOT NULL
    WINDOW one_session AS (PARTITION BY fixlog_session)
    QUALIFY count(*) OVER one_session >= 20
)
SELECT *,
       greatest(quantile_disc(abs(quantity - usual_quantity), 0.5)
                    OVER (PARTITION BY fixlog_session), 100) AS spread,
       (quantity - usual_quantity) / spread AS score
FROM sized QUALIFY abs(score) > 6
