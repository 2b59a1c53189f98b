WITH marked AS (
    SELECT line_id, log_line, string_split(regexp_replace(
               replace(log_line, chr(1), '|'),
               '(\d{4}-\d\d-\d\dT|\d{8}-)\d\d:\d\d:\d\d\.\d{1,6}[ \t]+[^ \t]+[ \t]+8=',
               chr(10) || '\0', 'g'), chr(10))[2:] AS entries
    FROM fix_log_lines WHERE starts_with(file_name, 'fix.log.')
), parted AS (
    SELECT line_id, log_line, generate_subscripts(entries, 1)::INT AS entry_no,
           regexp_extract(unnest(entries), '(?s)^(\S+)[ \t]+([^ \t]+)[ \t]+(.*?\|10=\d\d\d\|)',
                          ['clock', 'name', 'body']) AS part
    FROM marked
), pieces AS (
    SELECT line_id, entry_no,
           regexp_replace(part.clock, '^(\d{4})(\d\d)(\d\d)-', '\1-\2-\3T') AS fixlog_timestamp,
           part.name AS fixlog_session, part.body AS fixlog_message,
           log_line <> concat_ws(' ', fixlog_timestamp, fixlog_session, fixlog_message) AS repaired
    FROM parted
)
SELECT * FROM pieces
WHERE try_cast(fixlog_timestamp AS TIMESTAMP) IS NOT NULL
  AND NOT regexp_matches(fixlog_timestamp, '^0000|T24')
