-- The published models, with what they miss in live scoring and which of them is current.
WITH checked AS (
    SELECT *, coalesce(array_to_string(list_sort(list_filter(feature_names, lambda f: f NOT IN (
        'hour', 'weekday', 'is_weekend', 'is_night_txn', 'is_business_hours',
        'time_diff_from_last_txn', 'is_rapid_txn', 'customer_txn_count_24h',
        'customer_total_amount_24h', 'customer_avg_amount_24h', 'amount', 'amount_over_avg24h',
        'is_high_amount', 'is_very_high_amount', 'exceeds_monthly_limit', 'is_unusual_spending',
        'risk_amount_interaction', 'is_young_customer', 'is_senior_customer', 'customer_age',
        'customer_monthly_limit', 'risk_score'
    ))), ','), '') AS missing_features
    FROM model_versions
)
SELECT *, row_number() OVER (ORDER BY missing_features <> '', published_at DESC, model_id DESC) = 1
    AS is_current
FROM checked
