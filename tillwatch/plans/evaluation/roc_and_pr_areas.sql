-- Both areas by the trapezoid rule.
-- uses: precision_recall_curve
WITH strips AS (
    SELECT
        *,
        (false_positive_rate - lag(false_positive_rate, 1, 0) OVER curve)
            * (recall + lag(recall, 1, 0) OVER curve) / 2 AS roc_strip,
        (recall - lag(recall, 1, 0) OVER curve)
            * ("precision" + lag("precision", 1, "precision") OVER curve) / 2 AS pr_strip
    FROM precision_recall_curve
    WINDOW curve AS (PARTITION BY model_name ORDER BY threshold DESC)
)
SELECT
    model_name,
    max(true_positives) AS frauds,
    max(false_positives) AS non_frauds,
    if(frauds > 0 AND non_frauds > 0, sum(roc_strip), NULL) AS roc_area,
    if(frauds > 0 AND non_frauds > 0, sum(pr_strip), NULL) AS pr_area
FROM strips
GROUP BY model_name
