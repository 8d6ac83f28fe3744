-- uses: append_feature_increments, build_transaction_features
SELECT
    transaction_id,
    count(*) OVER (PARTITION BY transaction_id) AS old_rows,
    o.customer_txn_count_24h AS old_count_24h,
    n.customer_txn_count_24h AS new_count_24h,
    o.customer_total_amount_1month AS old_total_1month,
    n.customer_total_amount_1month AS new_total_1month,
    o.exceeds_monthly_limit AS old_exceeds_limit,
    n.exceeds_monthly_limit AS new_exceeds_limit
FROM build_transaction_features n JOIN append_feature_increments o USING (transaction_id)
QUALIFY increment_date = max(increment_date) OVER (PARTITION BY transaction_id)
