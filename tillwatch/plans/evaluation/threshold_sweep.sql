-- uses: labelled_scores, candidate_thresholds
WITH counts AS (
    SELECT
        model_name,
        threshold,
        count(*) FILTER (fraud_probability >= threshold AND is_fraud = 1) AS tp,
        count(*) FILTER (fraud_probability >= threshold AND is_fraud = 0) AS fp,
        count(*) FILTER (fraud_probability < threshold AND is_fraud = 1) AS fn,
        count(*) FILTER (fraud_probability < threshold AND is_fraud = 0) AS tn
    FROM labelled_scores, candidate_thresholds
    GROUP BY model_name, threshold
)
SELECT
    model_name,
    threshold,
    tp / greatest(tp + fp, 1) AS "precision",
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score,
    (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    tp AS true_positives,
    fp AS false_positives,
    fn AS false_negatives,
    tn AS true_negatives,
    fp / greatest(fp + tn, 1) AS false_positive_rate
FROM counts
