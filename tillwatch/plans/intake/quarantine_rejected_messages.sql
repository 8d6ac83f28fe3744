-- uses: inspected_messages
SELECT DISTINCT message_id, received_at, reject_reason, value AS value_text
FROM inspected_messages
WHERE reject_reason IS NOT NULL
