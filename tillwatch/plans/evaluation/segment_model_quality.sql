-- The ROC area comes from the frauds' rank sum, ties sharing their mean rank.
-- uses: labelled_scores, candidate_thresholds
WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM (
        SELECT
            model_name, fraud_probability, is_fraud,
            unnest(['merchant_category', 'device_type', 'transaction_city']) AS dimension,
            unnest([merchant_category, device_type, transaction_city]) AS segment
        FROM labelled_scores
    )
    WINDOW by_score AS (PARTITION BY model_name, dimension, segment ORDER BY fraud_probability)
), tried AS (
    SELECT
        model_name,
        dimension,
        segment,
        count(*) AS transactions,
        count(*) FILTER (is_fraud = 1) AS frauds,
        (sum(mean_rank * is_fraud) - frauds * (frauds + 1) / 2)
            / nullif(frauds * (transactions - frauds), 0) AS roc_area,
        threshold AS best_threshold,
        2 * count(*) FILTER (fraud_probability >= threshold AND is_fraud = 1)
            / greatest(frauds + count(*) FILTER (fraud_probability >= threshold), 1) AS best_f1
    FROM ranked, candidate_thresholds
    GROUP BY model_name, dimension, segment, threshold
)
SELECT * FROM tried
QUALIFY row_number() OVER (
    PARTITION BY model_name, dimension, segment ORDER BY best_f1 DESC, best_threshold
) = 1
