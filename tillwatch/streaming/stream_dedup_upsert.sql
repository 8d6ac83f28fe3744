-- uses: accepted_messages
SELECT * EXCLUDE (message_id, received_at), message_id
FROM accepted_messages
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY timestamp DESC, amount DESC, customer_id DESC, merchant_category DESC NULLS LAST,
        device_type DESC NULLS LAST, transaction_city DESC NULLS LAST, latitude DESC NULLS LAST,
        longitude DESC NULLS LAST, message_id
) = 1
