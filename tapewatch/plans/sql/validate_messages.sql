-- uses: deliveries, framed
WITH checked AS (
    SELECT d.record_id, declared_length, length(payload)::INTEGER AS actual_length,
           list_filter(
               CASE WHEN payload IS NULL THEN []
                    WHEN kind = 'D' THEN [35, 34, 49, 56, 52, 11, 38, 40, 44, 54, 55, 59, 58, 60]
                    WHEN kind = '8' THEN [35, 34, 49, 56, 52, 37, 41, 17, 39, 150, 151, 14, 32, 6,
                                          31, 38, 40, 44, 54, 55, 59, 58, 60]
                    WHEN kind = 'j' THEN [35, 34, 49, 56, 52, 37, 41, 38, 40, 44, 54, 55, 59, 45,
                                          372, 380, 58, 60] END,
               lambda tag: len(list_filter(string_split(payload, '|'), lambda field:
                   starts_with(field, tag || '=') AND field <> tag || '=')) = 0) AS missing
    FROM deliveries AS d LEFT JOIN framed USING (record_id)
)
SELECT record_id,
       CASE WHEN declared_length IS NULL THEN 'unframed'
            WHEN declared_length <> actual_length THEN 'bad_length'
            WHEN len(missing) > 0 THEN 'missing_tags' ELSE 'ok' END AS status,
       declared_length, actual_length, nullif(array_to_string(missing, ','), '') AS missing_tags
FROM checked
