-- The live feature definitions, applied to three sets of payments that are told apart by
-- `source`: all live transactions, each day's messages alone, and the labelled history.
-- uses: clean_transactions, accepted_messages, timed_history
WITH payments AS (
    SELECT 'live' AS source, * FROM clean_transactions
    UNION ALL BY NAME
    SELECT 'increment' AS source, received_at::DATE AS increment_date,
        * EXCLUDE (message_id, received_at)
    FROM accepted_messages
    QUALIFY row_number() OVER (
        PARTITION BY increment_date, transaction_id
        ORDER BY timestamp DESC, amount DESC, customer_id DESC, merchant_category DESC NULLS LAST,
            device_type DESC NULLS LAST, transaction_city DESC NULLS LAST,
            latitude DESC NULLS LAST, longitude DESC NULLS LAST
    ) = 1
    UNION ALL BY NAME
    SELECT 'history' AS source, transaction_id, timestamp, customer_id, amount, is_fraud
    FROM timed_history WHERE amount > 0
), measured AS (
    SELECT
        *,
        tick - lag(tick) OVER (history ORDER BY timestamp, transaction_id) AS gap,
        count(*) OVER (history ORDER BY tick RANGE 86400 PRECEDING) AS day_count,
        sum(exact) OVER (history ORDER BY tick RANGE 86400 PRECEDING) AS day_total,
        sum(exact) OVER (history ORDER BY tick RANGE 2592000 PRECEDING) AS month_total
    FROM (
        SELECT *, floor(epoch(timestamp))::BIGINT AS tick, amount::DECIMAL(20, 8) AS exact
        FROM payments LEFT JOIN cardholders USING (customer_id)
    )
    WINDOW history AS (PARTITION BY source, increment_date, customer_id)
)
SELECT
    * EXCLUDE (tick, exact, gap, day_count, day_total, month_total),
    hour(timestamp)::INT AS hour,
    (dayofweek(timestamp) + 1)::INT AS weekday,
    (isodow(timestamp) >= 6)::INT AS is_weekend,
    (hour(timestamp) NOT BETWEEN 6 AND 21)::INT AS is_night_txn,
    (hour(timestamp) BETWEEN 9 AND 17)::INT AS is_business_hours,
    gap AS time_diff_from_last_txn,
    if(gap <= 300, 1, 0) AS is_rapid_txn,
    day_count AS customer_txn_count_24h,
    day_total::DOUBLE AS customer_total_amount_24h,
    day_total::DOUBLE / day_count AS customer_avg_amount_24h,
    if(amount > 500, 1, 0) AS is_high_amount,
    if(amount > 1000, 1, 0) AS is_very_high_amount,
    month_total::DOUBLE AS customer_total_amount_1month,
    if(month_total > customer_monthly_limit, 1, 0) AS exceeds_monthly_limit,
    amount / (customer_avg_amount_24h + 1) AS amount_over_avg24h,
    if(exact * day_count > 3 * (day_total + day_count), 1, 0) AS is_unusual_spending,
    risk_score * amount / 1000 AS risk_amount_interaction,
    if(customer_age < 25, 1, 0) AS is_young_customer,
    if(customer_age > 65, 1, 0) AS is_senior_customer
FROM measured
