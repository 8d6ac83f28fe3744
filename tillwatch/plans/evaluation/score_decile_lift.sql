-- uses: labelled_scores
WITH ranked AS (
    SELECT *, (10 * (row_number() OVER (model ORDER BY fraud_probability DESC, transaction_id) - 1)
        // count(*) OVER model + 1)::INT AS decile
    FROM labelled_scores
    WINDOW model AS (PARTITION BY model_name)
), deciles AS (
    SELECT
        model_name,
        decile,
        count(*) AS transactions,
        count(*) FILTER (is_fraud = 1) AS frauds,
        avg(fraud_probability) AS mean_probability,
        frauds / transactions AS fraud_rate
    FROM ranked
    GROUP BY model_name, decile
)
SELECT
    *,
    fraud_rate * sum(transactions) OVER whole / nullif(sum(frauds) OVER whole, 0) AS lift,
    sum(frauds) OVER (whole ORDER BY decile) / nullif(sum(frauds) OVER whole, 0)
        AS cumulative_recall
FROM deciles
WINDOW whole AS (PARTITION BY model_name)
