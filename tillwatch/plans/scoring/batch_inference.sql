-- uses: training_values, tree_nodes
WITH RECURSIVE walk AS (
    SELECT transaction_id, node.*
    FROM build_training_features, model_versions JOIN tree_nodes node USING (model_id)
    WHERE place = 0
        AND list_has_all((SELECT list(DISTINCT feature) FROM training_values), feature_names)
    UNION ALL
    SELECT walk.transaction_id, node.*
    FROM walk
    JOIN training_values USING (transaction_id, feature)
    JOIN tree_nodes node ON node.model_id = walk.model_id AND node.tree_no = walk.tree_no
        AND node.place = if(value <= walk.cut, walk.low, walk.high)
)
SELECT
    model_id,
    transaction_id,
    if(model_kind = 'forest', avg(leaf), 1 / (1 + exp(-sum(leaf)))) AS fraud_probability,
    (fraud_probability >= optimal_threshold)::INT AS is_fraud_predicted,
    optimal_threshold AS threshold_used
FROM walk JOIN model_versions USING (model_id)
GROUP BY model_id, transaction_id, model_kind, optimal_threshold
