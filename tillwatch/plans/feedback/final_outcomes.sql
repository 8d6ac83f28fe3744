-- The latest conclusive finding on each transaction.
SELECT transaction_id, is_fraud AS final
FROM fraud_outcomes
WHERE is_fraud IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY known_at DESC, outcome_id DESC) = 1
