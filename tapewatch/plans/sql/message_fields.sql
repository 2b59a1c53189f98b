WITH segments AS (
    SELECT record_id, generate_subscripts(parts, 1)::INTEGER AS field_no, unnest(parts) AS segment
    FROM (SELECT record_id, string_split(fixlog_message, '|') AS parts FROM fix_envelopes)
)
SELECT record_id, field_no, try_cast(split_part(segment, '=', 1) AS INTEGER) AS tag,
       segment[strpos(segment, '=') + 1:] AS field_value,
       (row_number() OVER (PARTITION BY record_id, tag ORDER BY field_no))::INTEGER AS occurrence
FROM segments WHERE regexp_matches(segment, '\A\d{1,9}=')
