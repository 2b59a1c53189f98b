-- uses: breaches
WITH RECURSIVE alerts AS (
    SELECT fixlog_session, symbol, date_trunc('minute', log_time) AS one_minute
    FROM breaches WHERE symbol IS NOT NULL AND fixlog_session IS NOT NULL
), links AS (
    SELECT DISTINCT a.fixlog_session, b.fixlog_session AS other
    FROM alerts AS a JOIN alerts AS b USING (symbol, one_minute)
), reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.fixlog_session, links.other
    FROM reach JOIN links ON links.fixlog_session = reach.other
)
SELECT *
FROM (SELECT fixlog_session, count(*) AS alerts FROM alerts GROUP BY ALL)
JOIN (
    SELECT fixlog_session, min(other) AS case_id, count(*) AS case_sessions FROM reach GROUP BY ALL
)
USING (fixlog_session)
