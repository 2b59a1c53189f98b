-- The stream's distinct messages: of all copies, that with the lowest record_id.
-- uses: deliveries
SELECT * FROM deliveries
WHERE record_id IN (
    SELECT min(record_id) FROM fix_envelopes
    GROUP BY fixlog_timestamp, fixlog_session, fixlog_message
)
