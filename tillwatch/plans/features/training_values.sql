-- The training table's numeric columns with one row per payment and column, nulls as 0.
-- uses: build_training_features
SELECT transaction_id, feature, value
FROM (
    SELECT transaction_id, coalesce(COLUMNS(* EXCLUDE (
        transaction_id, customer_id, timestamp, merchant_category, device_type, transaction_city,
        customer_home_city
    )), 0)::DOUBLE
    FROM build_training_features
) UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (transaction_id))))
