-- uses: routed
SELECT flow_id, line_id, sink_name,
       CASE WHEN k > 0 AND field_delimiter <> ''
            THEN list_append(list_resize(parts, k - 1), CASE WHEN len(parts) >= k THEN list_reduce(
                     parts[k:], lambda rest, part: rest || field_delimiter || part) END)
            ELSE [log_line] END AS pieces
FROM (SELECT *, string_split(log_line, field_delimiter) AS parts, len(field_names) AS k FROM routed)
