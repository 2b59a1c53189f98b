WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, coalesce(string_split(text, chr(10)), [NULL]) AS parts FROM documents)
), windows AS (
    SELECT doc_id, place, lead(place, 2) OVER in_text AS last_place,
        line AS a, lead(line) OVER in_text AS b, lead(line, 2) OVER in_text AS c
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), later AS (
    SELECT doc_id, place, last_place FROM windows WHERE last_place IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY a, b, c ORDER BY doc_id, place) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, last_place + 1)) AS place, true AS gone FROM later
)
SELECT doc_id,
    coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL),
             CASE WHEN count(line) > 0 THEN '' END) AS text,
    count(*) AS n_lines, count(gone) AS n_removed_lines
FROM lines LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
