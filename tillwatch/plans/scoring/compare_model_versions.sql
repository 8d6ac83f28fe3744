-- uses: live_scores, score_transactions
WITH compared AS (
    SELECT
        model_id,
        count(*) FILTER (own.is_fraud_predicted = 1) AS alerts,
        count(*) FILTER (own.is_fraud_predicted > live.is_fraud_predicted) AS gained,
        count(*) FILTER (own.is_fraud_predicted < live.is_fraud_predicted) AS lost,
        avg(own.fraud_probability) AS mean_probability
    FROM checked_models
    LEFT JOIN live_scores own USING (model_id)
    LEFT JOIN score_transactions live USING (transaction_id)
    WHERE missing_features = ''
    GROUP BY model_id
)
SELECT model_id, is_current::INT AS is_current, missing_features, compared.* EXCLUDE (model_id)
FROM checked_models LEFT JOIN compared USING (model_id)
