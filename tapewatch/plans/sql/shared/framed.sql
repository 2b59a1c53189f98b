-- The delivered messages that are framed, with their declared length and payload.
SELECT record_id, fixlog_message, try_cast(frame.declared AS INTEGER) AS declared_length,
       frame.payload
FROM (
    SELECT *, regexp_extract(fixlog_message, '(?s)\A8=[^|]+\|9=(\d{1,9})\|(.*\|)10=\d{3}\|\z',
                             ['declared', 'payload']) AS frame
    FROM fix_envelopes
)
WHERE frame.payload <> ''
