-- uses: clean_transactions, score_transactions
SELECT
    transaction_id, customer_id, timestamp, amount,
    fraud_probability, is_fraud_predicted, threshold_used
FROM clean_transactions JOIN score_transactions USING (transaction_id)
