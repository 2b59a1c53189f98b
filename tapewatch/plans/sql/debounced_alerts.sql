-- uses: breaches
WITH RECURSIVE alerts AS (
    SELECT record_id, symbol, coalesce(symbol, '') AS name, ms, log_time, gross_notional,
           row_number() OVER (PARTITION BY symbol ORDER BY ms, record_id) AS place,
           1 + count(*) OVER (PARTITION BY symbol ORDER BY ms
                              RANGE BETWEEN UNBOUNDED PRECEDING AND 59999 FOLLOWING) AS next_place
    FROM breaches
), sent AS (
    SELECT * FROM alerts WHERE place = 1
    UNION ALL
    SELECT a.* FROM sent JOIN alerts AS a ON a.name = sent.name AND a.place = sent.next_place
)
SELECT record_id, symbol, log_time, gross_notional, next_place - place - 1 AS held_back FROM sent
