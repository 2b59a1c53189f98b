-- uses: deliveries
SELECT tag_35 AS type_code,
       coalesce(array_to_string([
           split_part(segment, '=', 1)
           FOR segment IN string_split(fixlog_message, '|') IF regexp_matches(segment, '\A\d+=')
       ], ','), '') AS layout,
       count(*) AS messages, count(DISTINCT fixlog_session) AS sessions,
       make_timestamp(epoch_us(min(arrived_at))) AS first_seen,
       make_timestamp(epoch_us(max(arrived_at))) AS last_seen,
       min(record_id) AS example_record_id
FROM deliveries GROUP BY 1, 2
