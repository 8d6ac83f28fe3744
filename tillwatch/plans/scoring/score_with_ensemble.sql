-- uses: live_scores
WITH members AS (
    SELECT model_id, model_kind FROM checked_models
    WHERE missing_features = ''
    QUALIFY row_number() OVER (
        PARTITION BY model_kind ORDER BY published_at DESC, model_id DESC
    ) = 1
)
SELECT
    transaction_id,
    max(s.fraud_probability) FILTER (model_kind = 'forest') AS forest_probability,
    max(s.fraud_probability) FILTER (model_kind = 'boosted') AS boosted_probability,
    avg(s.fraud_probability) AS fraud_probability,
    (avg(s.fraud_probability) >= avg(s.threshold_used))::INT AS is_fraud_predicted,
    avg(s.threshold_used) AS threshold_used
FROM live_scores s JOIN members USING (model_id)
GROUP BY transaction_id
