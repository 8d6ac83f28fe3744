-- uses: labelled_scores, fraud_rule_hits
SELECT
    model_name,
    (fraud_probability > 0.5)::INT AS by_model,
    (over_limit + risky_away + on_tablet > 0)::INT AS by_rule,
    count(*) AS transactions,
    count(*) FILTER (is_fraud = 1) AS frauds,
    frauds / transactions AS fraud_rate,
    sum(loss)::DOUBLE AS fraud_amount
FROM labelled_scores JOIN fraud_rule_hits USING (transaction_id)
GROUP BY model_name, by_model, by_rule
