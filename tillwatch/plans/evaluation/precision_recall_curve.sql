-- uses: labelled_scores
SELECT DISTINCT
    model_name,
    fraud_probability AS threshold,
    count(*) FILTER (is_fraud = 1) OVER flagged AS true_positives,
    count(*) FILTER (is_fraud = 0) OVER flagged AS false_positives,
    true_positives / (true_positives + false_positives) AS "precision",
    true_positives / greatest(sum(is_fraud) OVER model, 1) AS recall,
    false_positives / greatest(sum(1 - is_fraud) OVER model, 1) AS false_positive_rate,
    (sum(loss) OVER flagged)::DOUBLE AS fraud_amount_caught
FROM labelled_scores
WINDOW
    model AS (PARTITION BY model_name),
    flagged AS (PARTITION BY model_name ORDER BY fraud_probability DESC)
