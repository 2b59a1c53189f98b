WITH codes AS (
    SELECT vec_id,
        [place FOR part, place IN embedding IF part > 0 AND NOT isnan(part)] AS ones
    FROM embeddings WHERE len(embedding) > 0
), pairs AS (
    SELECT asked.vec_id AS query_id, codes.vec_id,
        len(asked.ones) + len(codes.ones) - 2 * len(list_intersect(asked.ones, codes.ones)) AS bits
    FROM codes AS asked, codes WHERE asked.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY bits, vec_id))::INT AS rank,
    vec_id, bits::INT AS distance
FROM pairs QUALIFY rank <= 10
