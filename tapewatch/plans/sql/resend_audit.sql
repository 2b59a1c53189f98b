-- uses: messages
SELECT r.record_id, r.fixlog_session, r.sender, r.seq, o.record_id AS original_record_id,
       CASE WHEN o.record_id IS NULL THEN 'no_original'
            WHEN row(o.kind, o.symbol, o.quantity, o.price, o.sign)
                 IS DISTINCT FROM row(r.kind, r.symbol, r.quantity, r.price, r.sign) THEN 'altered'
            ELSE 'repeat' END AS verdict
FROM (
    SELECT * FROM messages
    WHERE resend AND COLUMNS(['ms', 'fixlog_session', 'sender', 'seq']) IS NOT NULL
) AS r
LEFT JOIN (SELECT * FROM messages WHERE NOT resend) AS o
       ON o.fixlog_session = r.fixlog_session AND o.sender = r.sender AND o.seq = r.seq
      AND o.log_date = r.log_date AND o.ms <= r.ms
QUALIFY row_number() OVER (PARTITION BY r.record_id ORDER BY o.ms DESC, o.record_id DESC) = 1
