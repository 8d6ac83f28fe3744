WITH cutoff AS (
    SELECT max(timestamp) - INTERVAL 14 DAY FROM served_txns
), known AS (
    SELECT * FROM fraud_outcomes
    WHERE is_fraud IS NOT NULL AND known_at <= (FROM cutoff)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY known_at DESC, outcome_id DESC
    ) = 1
)
SELECT *, 'history' AS origin, NULL::TIMESTAMP AS label_known_at FROM labelled_txns
UNION ALL
SELECT
    transaction_id, customer_id, strftime(timestamp, '%Y-%m-%d %H:%M:%S'), amount,
    merchant_category, device_type, transaction_city, latitude, longitude, is_fraud,
    'served', known_at
FROM served_txns ANTI JOIN labelled_txns USING (transaction_id)
LEFT JOIN known USING (transaction_id)
WHERE timestamp <= (FROM cutoff)
