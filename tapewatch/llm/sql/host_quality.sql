WITH split AS (
    SELECT doc_id, lower(source) AS domain, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
              IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS a, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, a, lead(a) OVER in_text AS b, lead(a, 2) OVER in_text AS c
    FROM places WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(c) OVER (PARTITION BY doc_id, a, b, c) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS word FROM repeated)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, domain, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM split LEFT JOIN covered USING (doc_id)
), hosts AS (
    SELECT domain, count(*) AS size, avg(base_failed::INT) AS rate
    FROM measured WHERE domain IS NOT NULL GROUP BY domain
), fitted AS (
    SELECT avg(rate) AS mean, avg(1 / size) AS by_chance,
        var_samp(rate) - mean * (1 - mean) * by_chance AS spread,
        CASE WHEN spread > 0
             THEN least(greatest(mean * (1 - mean) * (1 - by_chance) / spread - 1, 2), 10000)
             ELSE 10000 END AS strength
    FROM hosts
), verdicts AS (
    SELECT domain, (rate * size + mean * strength) / (size + strength) AS host_failure_rate,
        1 - host_failure_rate < 0.5 * (1 - mean) AS rejected
    FROM hosts, fitted
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND rejected IS NOT TRUE AS kept, domain, host_failure_rate,
    rejected IS TRUE AS host_rejected
FROM measured LEFT JOIN verdicts USING (domain)
