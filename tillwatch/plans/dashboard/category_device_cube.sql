-- uses: served
SELECT
    ['both', 'category', 'device', 'total'][grouping(merchant_category, device_type) + 1] AS level,
    merchant_category,
    device_type,
    count(amount) AS transactions,
    coalesce(sum(exact), 0)::DOUBLE AS total_amount,
    count(*) FILTER (is_alert) AS alerts,
    coalesce(sum(flagged_exact), 0)::DOUBLE AS alert_amount,
    alerts / nullif(transactions, 0) AS alert_rate,
    avg(fraud_probability) AS mean_probability
FROM served
GROUP BY CUBE (merchant_category, device_type)
HAVING transactions > 0
