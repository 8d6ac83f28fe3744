-- uses: served
WITH favourites AS (
    SELECT customer_id, merchant_category AS top_category
    FROM served
    WHERE merchant_category IS NOT NULL
    GROUP BY customer_id, merchant_category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, top_category) = 1
)
SELECT
    customer_id,
    coalesce(max(is_known), 0) AS has_record,
    risk_score,
    count(amount) AS transactions,
    coalesce(sum(exact), 0)::DOUBLE AS total_amount,
    total_amount / nullif(transactions, 0) AS mean_amount,
    min(timestamp) AS first_time,
    max(timestamp) AS last_time,
    count(DISTINCT transaction_city) AS cities,
    top_category,
    count(*) FILTER (is_alert) AS alerts,
    avg(fraud_probability) AS mean_probability,
    max(fraud_probability) AS max_probability,
    sum(if(timestamp >= anchor - INTERVAL 30 DAY, exact, 0))::DOUBLE
        / nullif(customer_monthly_limit, 0) AS limit_use
FROM served
LEFT JOIN favourites USING (customer_id)
FULL JOIN (SELECT *, 1 AS is_known FROM cardholders) USING (customer_id)
GROUP BY customer_id, risk_score, top_category, customer_monthly_limit
