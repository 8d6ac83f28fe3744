-- uses: served
SELECT
    transaction_city,
    row_number() OVER (city ORDER BY fraud_probability DESC, amount DESC, transaction_id)::INT
        AS "position",
    transaction_id, customer_id, amount, fraud_probability,
    count(*) OVER city AS city_alerts
FROM served
WHERE is_alert
WINDOW city AS (PARTITION BY transaction_city)
QUALIFY "position" <= 10
