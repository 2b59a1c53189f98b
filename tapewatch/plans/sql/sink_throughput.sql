-- uses: parsed_records
WITH records AS (
    SELECT record_id, sink_name, make_timestamp(epoch_us(arrived_at)) AS arrived,
           coalesce(strlen(payload), 0) AS size, count(*) AS reads
    FROM shipped_records GROUP BY ALL
), rated AS (
    SELECT *, count(*) OVER one_second AS second_records, sum(size) OVER one_second AS second_bytes
    FROM records JOIN (SELECT DISTINCT * FROM parsed_records) USING (record_id)
    WINDOW one_second AS (PARTITION BY sink_name, date_trunc('second', arrived))
)
SELECT sink_name, date_trunc('hour', arrived) AS arrival_hour, count(*) AS records,
       sum(size)::BIGINT AS payload_bytes, sum(reads - 1)::BIGINT AS rereads,
       count(*) FILTER (malformed) AS malformed,
       count(*) FILTER (
           NOT malformed AND fixlog_timestamp || fixlog_session || fixlog_message IS NULL)
           AS incomplete,
       max(second_records) AS peak_second_records, max(second_bytes)::BIGINT AS peak_second_bytes
FROM rated GROUP BY 1, 2
