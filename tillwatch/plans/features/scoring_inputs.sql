-- What a model is given for each payment of `point_in_time_features`.
-- uses: point_in_time_features
SELECT
    source, transaction_id, hour, weekday, is_weekend, is_night_txn, is_business_hours,
    coalesce(time_diff_from_last_txn, 0)::DOUBLE AS time_diff_from_last_txn,
    is_rapid_txn, customer_txn_count_24h, customer_total_amount_24h, customer_avg_amount_24h,
    amount, amount_over_avg24h, is_high_amount, is_very_high_amount, exceeds_monthly_limit,
    is_unusual_spending,
    coalesce(risk_amount_interaction, 0) AS risk_amount_interaction,
    is_young_customer, is_senior_customer,
    coalesce(customer_age, 0) AS customer_age,
    coalesce(customer_monthly_limit, 0)::DOUBLE AS customer_monthly_limit,
    coalesce(risk_score, 0)::DOUBLE AS risk_score,
    is_fraud
FROM point_in_time_features
WHERE source <> 'increment'
