-- uses: deliveries
WITH checks AS (
    SELECT message_type, coalesce(fixlog_message, '') AS message,
           unnest(['Symbol', 'Text', 'Quantity', 'Price', 'SideSign']) AS field_name,
           unnest(['|55=', '|58=', '|38=', '|44=', '|54=']) AS opening,
           unnest([symbol IS NULL, free_text IS NULL, quantity IS NULL, price IS NULL,
                   sign IS NULL])
               AS failed
    FROM deliveries
)
SELECT message_type, field_name, count(*) AS messages, count(*) FILTER (NOT failed) AS decoded,
       count(*) FILTER (NOT contains(message, opening)) AS absent,
       count(*) FILTER (failed AND contains(message, opening)) AS unusable
FROM checks GROUP BY ALL
