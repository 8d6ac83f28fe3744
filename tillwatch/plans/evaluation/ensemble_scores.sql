SELECT
    transaction_id,
    count(*) AS models,
    avg(fraud_probability) AS ensemble_probability,
    min(fraud_probability) AS min_probability,
    max(fraud_probability) AS max_probability,
    count(*) FILTER (fraud_probability > 0.5) AS fraud_votes,
    (fraud_votes NOT IN (0, models))::INT AS disputed
FROM backtest_scores
WHERE fraud_probability IS NOT NULL
GROUP BY transaction_id
