-- uses: accepted_messages
SELECT
    transaction_id,
    count(DISTINCT message_id) AS messages,
    count(DISTINCT (timestamp, customer_id, amount, merchant_category, device_type,
        transaction_city, latitude, longitude)) AS versions,
    min(timestamp) AS first_time,
    max(timestamp) AS last_time,
    min(amount) AS min_amount,
    max(amount) AS max_amount,
    concat_ws(',',
        if(count(DISTINCT [amount]) > 1, 'amount', NULL),
        if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
        if(count(DISTINCT [device_type]) > 1, 'device_type', NULL),
        if(count(DISTINCT [latitude]) > 1, 'latitude', NULL),
        if(count(DISTINCT [longitude]) > 1, 'longitude', NULL),
        if(count(DISTINCT [merchant_category]) > 1, 'merchant_category', NULL),
        if(count(DISTINCT [timestamp]) > 1, 'timestamp', NULL),
        if(count(DISTINCT [transaction_city]) > 1, 'transaction_city', NULL)
    ) AS changed_fields
FROM accepted_messages
GROUP BY transaction_id
HAVING versions > 1
