-- uses: scoring_values, point_in_time_training_features
WITH raised AS (
    SELECT transaction_id, feature FROM scoring_values
    WHERE source = 'history' AND value = 1 AND feature <> 'is_business_hours'
        AND (starts_with(feature, 'is_') OR feature = 'exceeds_monthly_limit')
), matched AS (
    SELECT DISTINCT
        transaction_id,
        array_to_string(list_sort(list_distinct([a.feature, b.feature, c.feature])), ',') AS pattern
    FROM raised a JOIN raised b USING (transaction_id) JOIN raised c USING (transaction_id)
)
SELECT
    pattern,
    count(*) AS transactions,
    count(*) FILTER (is_fraud = 1) AS frauds,
    frauds / transactions AS fraud_rate,
    fraud_rate / (SELECT nullif(avg(is_fraud), 0) FROM point_in_time_training_features) AS lift
FROM matched JOIN point_in_time_training_features USING (transaction_id)
WHERE is_fraud IN (0, 1)
GROUP BY pattern
