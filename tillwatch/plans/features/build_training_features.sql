-- uses: timed_history
WITH measured AS (
    SELECT
        *,
        epoch(timestamp - lag(timestamp) OVER (history ORDER BY timestamp, transaction_id)) AS gap,
        count(*) OVER history AS payments,
        count(amount) OVER history AS amounts,
        sum(amount::DECIMAL(20, 8)) OVER history AS total
    FROM timed_history LEFT JOIN cardholders USING (customer_id)
    WINDOW history AS (PARTITION BY customer_id)
)
SELECT
    * EXCLUDE (gap, payments, amounts, total),
    hour(timestamp)::INT AS hour,
    (isodow(timestamp) - 1)::INT AS weekday,
    (isodow(timestamp) >= 6)::INT AS is_weekend,
    (hour(timestamp) NOT BETWEEN 6 AND 21)::INT AS is_night_txn,
    (hour(timestamp) BETWEEN 9 AND 17)::INT AS is_business_hours,
    coalesce(gap, 0) AS time_diff_from_last_txn,
    if(gap <= 300, 1, 0) AS is_rapid_txn,
    payments AS customer_txn_count_24h,
    total::DOUBLE AS customer_total_amount_24h,
    total::DOUBLE / amounts AS customer_avg_amount_24h,
    if(amount > 500, 1, 0) AS is_high_amount,
    if(amount > 1000, 1, 0) AS is_very_high_amount,
    total::DOUBLE AS customer_total_amount_1month,
    if(total > customer_monthly_limit, 1, 0) AS exceeds_monthly_limit,
    amount / nullif(customer_avg_amount_24h + 1, 0) AS amount_over_avg24h,
    if((amount::DECIMAL(20, 8) * amounts - 3 * (total + amounts)) * sign(total + amounts) > 0, 1, 0)
        AS is_unusual_spending,
    risk_score * amount / 1000 AS risk_amount_interaction,
    if(customer_age < 25, 1, 0) AS is_young_customer,
    if(customer_age > 65, 1, 0) AS is_senior_customer
FROM measured
