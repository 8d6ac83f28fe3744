-- uses: build_transaction_features
SELECT
    transaction_id, customer_id, timestamp, amount, time_diff_from_last_txn, is_rapid_txn,
    customer_txn_count_24h, customer_total_amount_24h, customer_avg_amount_24h,
    customer_total_amount_1month, exceeds_monthly_limit, amount_over_avg24h, is_unusual_spending
FROM build_transaction_features
