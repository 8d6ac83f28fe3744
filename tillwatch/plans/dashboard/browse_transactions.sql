SELECT
    transaction_id, timestamp, customer_id, amount, merchant_category, device_type,
    transaction_city, latitude, longitude, fraud_probability, threshold_used,
    if(fraud_probability >= threshold_used, 1, 0) AS is_alert
FROM served_txns
ORDER BY timestamp DESC, transaction_id DESC
LIMIT 100
