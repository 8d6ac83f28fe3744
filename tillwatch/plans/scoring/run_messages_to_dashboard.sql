-- uses: publish_serving_records
SELECT
    timestamp::DATE AS txn_date,
    transaction_city,
    count(*) AS transactions,
    sum(amount::DECIMAL(20, 8))::DOUBLE AS total_amount,
    count(*) FILTER (is_fraud_predicted = 1) AS alerts,
    sum(amount::DECIMAL(20, 8) * is_fraud_predicted)::DOUBLE AS alert_amount,
    count(*) FILTER (is_fraud_predicted = 1 AND triage_status <> 'resolved') AS open_alerts,
    avg(fraud_probability) AS mean_probability
FROM publish_serving_records
GROUP BY txn_date, transaction_city
