-- uses: framed
WITH bodies AS (
    SELECT record_id, array_to_string([
               regexp_replace(
                   field, '\A(52|60)=(\d{4})-(\d\d)-(\d\d)T(\d\d:\d\d:\d\d\.\d{3})\z',
                   '\1=\2\3\4-\5')
               FOR field IN string_split(payload, '|')
           ], chr(1)) AS body
    FROM framed WHERE NOT contains(fixlog_message, chr(1))
), heads AS (
    SELECT *, '8=FIX.4.4' || chr(1) || '9=' || strlen(body) || chr(1) || body AS head FROM bodies
)
SELECT record_id, strlen(body)::INTEGER AS body_length,
       printf('%03d', list_sum([
           ('0x' || byte)::INTEGER FOR byte IN regexp_extract_all(hex(head), '..')
       ])::BIGINT % 256) AS checksum,
       head || '10=' || checksum || chr(1) AS wire_message
FROM heads
