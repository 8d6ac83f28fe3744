-- uses: served
SELECT
    (slot // 24 + 1)::INT AS weekday,
    (slot - slot // 24 * 24)::INT AS hour,
    count(amount) AS transactions,
    coalesce(sum(exact), 0)::DOUBLE AS total_amount,
    count(*) FILTER (is_alert) AS alerts,
    coalesce(sum(flagged_exact), 0)::DOUBLE AS alert_amount,
    alerts / nullif(transactions, 0) AS alert_rate,
    avg(fraud_probability) AS mean_probability
FROM range(168) AS slots(slot)
LEFT JOIN served ON dayofweek(timestamp) * 24 + hour(timestamp) = slot
GROUP BY slot
