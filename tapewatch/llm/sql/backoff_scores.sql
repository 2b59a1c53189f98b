WITH split AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS c, generate_subscripts(words, 1) AS place FROM split
), trigrams AS (
    SELECT doc_id, place, lag(c, 2) OVER in_text AS a, lag(c) OVER in_text AS b, c
    FROM places WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
        greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS n0,
        count(c) OVER (PARTITION BY c) - count(c) OVER (PARTITION BY doc_id, c) AS n1,
        count(b) OVER (PARTITION BY b, c) - count(b) OVER (PARTITION BY doc_id, b, c) AS n2,
        count(a) OVER (PARTITION BY a, b, c) - count(a) OVER (PARTITION BY doc_id, a, b, c) AS n3
    FROM trigrams
), scored AS (
    SELECT doc_id, place, n1,
        least(place, 3) - (n1 > 0)::INT - (n2 > 0)::INT - (n3 > 0)::INT AS backoffs,
        CASE WHEN n3 > 0 THEN n3 / lag(n2) OVER in_text
             WHEN n2 > 0 THEN n2 / lag(n1) OVER in_text
             ELSE greatest(n1, 1) / n0 END AS ratio
    FROM elsewhere WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
    count(*) FILTER (n1 = 0) AS n_unknown,
    coalesce(sum(log10(ratio * pow(0.4, backoffs))), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM split LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
