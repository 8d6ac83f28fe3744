-- uses: clean_transactions
SELECT
    customer_id,
    count(*) AS transactions,
    sum(amount::DECIMAL(28, 8))::DOUBLE AS total_amount,
    min(timestamp) AS first_time,
    max(timestamp) AS last_time,
    (trim(customer_id, ' ') IN (SELECT customer_id FROM cardholders))::INT AS matches_when_trimmed
FROM clean_transactions ANTI JOIN cardholders USING (customer_id)
GROUP BY customer_id
