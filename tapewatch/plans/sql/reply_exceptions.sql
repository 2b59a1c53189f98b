-- uses: messages
SELECT r.record_id, r.fixlog_session, if(o.record_id IS NULL, 'orphan', 'mismatch') AS problem,
       o.record_id AS order_record_id,
       CASE WHEN o.record_id IS NOT NULL THEN concat_ws(',',
           CASE WHEN r.symbol IS DISTINCT FROM o.symbol THEN 'Symbol' END,
           CASE WHEN r.quantity IS DISTINCT FROM o.quantity THEN 'Quantity' END,
           CASE WHEN r.price IS DISTINCT FROM o.price THEN 'Price' END,
           CASE WHEN r.side IS DISTINCT FROM o.side THEN 'Side' END) END AS differing
FROM (SELECT * FROM messages WHERE kind IN ('8', 'j') AND ms IS NOT NULL) AS r
LEFT JOIN (SELECT * FROM messages WHERE kind = 'D') AS o
       ON r.fixlog_session = o.fixlog_session AND r.tag_41 = o.tag_11
      AND r.ms BETWEEN o.ms AND o.ms + 60000
QUALIFY row_number() OVER (PARTITION BY r.record_id ORDER BY o.ms DESC, o.record_id) = 1
    AND differing IS DISTINCT FROM ''
