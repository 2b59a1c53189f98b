-- Distinct, timed fills with a symbol that are not resends.
-- uses: messages
SELECT * FROM messages WHERE kind = '8' AND ms IS NOT NULL AND symbol IS NOT NULL AND NOT resend
