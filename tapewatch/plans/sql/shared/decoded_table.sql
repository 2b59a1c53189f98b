-- The columns of the decoded table, for every origin.
-- uses: decoded
SELECT origin, record_id, message_type AS "MessageType", symbol AS "Symbol", free_text AS "Text",
       quantity AS "Quantity", price AS "Price", notional AS "Notional", side AS "Side",
       sign AS "SideSign", fixlog_session, fixlog_message, fixlog_timestamp
FROM decoded
