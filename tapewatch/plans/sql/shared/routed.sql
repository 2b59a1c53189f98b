-- Every flow with every line of the files that fit its pattern.
SELECT * FROM shipper_flows JOIN fix_log_lines ON regexp_full_match(
    file_name,
    '(?s)' || array_to_string(list_transform(string_split(file_pattern, ''), lambda c:
        CASE c WHEN '*' THEN '.*' WHEN '?' THEN '.' ELSE regexp_escape(c) END), ''))
