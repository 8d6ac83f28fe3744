-- uses: served
SELECT
    grouping(transaction_city)::INT AS is_total,
    transaction_city,
    count(amount) AS transactions,
    coalesce(sum(exact), 0)::DOUBLE AS total_amount,
    count(*) FILTER (is_alert) AS alerts,
    coalesce(sum(flagged_exact), 0)::DOUBLE AS alert_amount,
    alerts / nullif(transactions, 0) AS alert_rate,
    avg(fraud_probability) AS mean_probability,
    count(DISTINCT customer_id) AS customers,
    count(*) FILTER (transaction_city <> customer_home_city) AS visitor_transactions,
    count(*) FILTER (transaction_city <> customer_home_city AND is_alert) AS visitor_alerts
FROM served LEFT JOIN cardholders USING (customer_id)
GROUP BY ROLLUP (transaction_city)
HAVING transactions > 0
