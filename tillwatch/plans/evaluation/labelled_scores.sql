-- The given scores of transactions with a confirmed label. `loss` is a fraud's positive amount.
SELECT *, if(is_fraud = 1 AND amount > 0, amount, 0)::DECIMAL(20, 8) AS loss
FROM backtest_scores JOIN labelled_txns USING (transaction_id)
WHERE fraud_probability IS NOT NULL AND is_fraud IN (0, 1)
