-- uses: routed
SELECT flow_id, sink_name, if(random_key, 'record_stream', 'file_delivery') AS kind,
       count(log_line) AS records, count(log_line) FILTER (random_key) AS keyed_records,
       count(DISTINCT log_line) AS different_lines,
       coalesce(sum(strlen(log_line)), 0)::BIGINT AS line_bytes
FROM shipper_flows LEFT JOIN (SELECT flow_id, log_line FROM routed) USING (flow_id)
GROUP BY flow_id, sink_name, random_key
