-- uses: labelled_scores, roc_and_pr_areas
WITH counts AS (
    SELECT
        model_name,
        count(*) FILTER (fraud_probability > 0.5 AND is_fraud = 1) AS tp,
        count(*) FILTER (fraud_probability > 0.5 AND is_fraud = 0) AS fp,
        count(*) FILTER (fraud_probability <= 0.5 AND is_fraud = 1) AS fn,
        count(*) FILTER (fraud_probability <= 0.5 AND is_fraud = 0) AS tn
    FROM labelled_scores
    GROUP BY model_name
)
SELECT model_name, metric, metric_value
FROM counts JOIN roc_and_pr_areas USING (model_name), LATERAL (VALUES
    ('true_positives', tp::DOUBLE),
    ('false_positives', fp),
    ('false_negatives', fn),
    ('true_negatives', tn),
    ('accuracy', (tp + tn) / (tp + fp + fn + tn)),
    ('precision', tp / greatest(tp + fp, 1)),
    ('recall', tp / greatest(tp + fn, 1)),
    ('f1_score', 2 * tp / greatest(2 * tp + fp + fn, 1)),
    ('auc_roc', roc_area)
) AS metrics(metric, metric_value)
