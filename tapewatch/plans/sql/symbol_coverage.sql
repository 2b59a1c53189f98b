-- uses: messages, tickers
WITH ordered AS (
    SELECT regexp_extract(fixlog_message, '\|55=([^|]+)\|', 1) AS symbol, count(*) AS n
    FROM messages WHERE kind = 'D' GROUP BY 1
), listed AS (
    SELECT symbol, count(*) AS n FROM tickers GROUP BY symbol
)
SELECT symbol, coalesce(listed.n, 0) AS listings, coalesce(ordered.n, 0) AS new_orders,
       CASE WHEN listed.n IS NULL THEN 'unlisted' WHEN ordered.n IS NULL THEN 'idle'
            ELSE 'traded' END AS status,
       regexp_full_match(symbol, '[A-Z.]+') AS decodable
FROM ordered FULL JOIN listed USING (symbol) WHERE symbol <> ''
