-- The acceptable rows of the log, repeats included.
-- uses: inspected_messages
SELECT
    message_id, received_at, transaction_id, timestamp, customer_id, amount,
    merchant_category, device_type, transaction_city, latitude, longitude
FROM inspected_messages
WHERE reject_reason IS NULL
