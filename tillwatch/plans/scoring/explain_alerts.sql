-- uses: score_transactions
WITH RECURSIVE trials AS (
    SELECT transaction_id, feature AS zeroed, value AS feature_value, fraud_probability, m.*
    FROM score_transactions JOIN scoring_values USING (transaction_id), checked_models m
    WHERE source = 'live' AND is_fraud_predicted = 1 AND is_current
        AND list_contains(feature_names, feature)
), walk AS (
    SELECT transaction_id, zeroed, node.*
    FROM trials JOIN tree_nodes node USING (model_id)
    WHERE place = 0
    UNION ALL
    SELECT walk.transaction_id, zeroed, node.*
    FROM walk
    JOIN scoring_values USING (transaction_id, feature)
    JOIN tree_nodes node ON node.model_id = walk.model_id AND node.tree_no = walk.tree_no
        AND node.place = if(if(walk.feature = zeroed, 0, value) <= walk.cut, walk.low, walk.high)
    WHERE source = 'live'
)
SELECT
    transaction_id,
    zeroed AS feature,
    feature_value,
    fraud_probability,
    if(model_kind = 'forest', avg(leaf), 1 / (1 + exp(-sum(leaf)))) AS probability_without,
    (probability_without < optimal_threshold)::INT AS is_decisive
FROM walk JOIN trials USING (transaction_id, zeroed)
GROUP BY transaction_id, zeroed, feature_value, fraud_probability, model_kind, optimal_threshold
