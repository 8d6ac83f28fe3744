-- uses: served
SELECT
    customer_id,
    count(*) AS transactions,
    sum(exact)::DOUBLE AS total_amount,
    count(*) FILTER (is_alert) AS alerts,
    max(fraud_probability) AS max_probability,
    count(DISTINCT transaction_city) AS cities,
    last(transaction_id ORDER BY timestamp, transaction_id) AS last_transaction_id,
    max(timestamp) AS last_time,
    last(transaction_city ORDER BY timestamp, transaction_id) AS last_city
FROM served
GROUP BY customer_id
