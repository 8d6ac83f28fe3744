-- uses: scoring_values, point_in_time_training_features, checked_models, tree_nodes
WITH RECURSIVE walk AS (
    SELECT transaction_id, is_fraud, node.*
    FROM point_in_time_training_features, checked_models JOIN tree_nodes node USING (model_id)
    WHERE is_fraud IN (0, 1) AND model_kind = 'boosted' AND missing_features = '' AND place = 0
    UNION ALL
    SELECT walk.transaction_id, is_fraud, node.*
    FROM walk
    JOIN scoring_values USING (transaction_id, feature)
    JOIN tree_nodes node ON node.model_id = walk.model_id AND node.tree_no = walk.tree_no
        AND node.place = if(value <= walk.cut, walk.low, walk.high)
    WHERE source = 'history'
), margins AS (
    SELECT model_id, tree_no, is_fraud,
        round(sum(leaf) OVER (PARTITION BY model_id, transaction_id ORDER BY tree_no), 9) AS margin
    FROM walk
    WHERE leaf IS NOT NULL
), points AS (
    SELECT
        *,
        1 / (1 + exp(-margin)) AS p,
        avg(is_fraud) OVER ranking AS precision_here,
        avg(is_fraud) OVER (ranking GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS precision_before
    FROM margins
    WINDOW ranking AS (PARTITION BY model_id, tree_no ORDER BY margin DESC)
)
SELECT
    model_id,
    tree_no,
    avg(-ln(if(is_fraud = 1, p, 1 - p))) AS log_loss,
    CASE WHEN min(is_fraud) = 0 THEN
        avg((precision_here + coalesce(precision_before, precision_here)) / 2) FILTER (is_fraud = 1)
    END AS pr_area
FROM points
GROUP BY model_id, tree_no
