-- uses: served
SELECT
    date_range,
    count(amount) AS transactions,
    coalesce(sum(exact), 0)::DOUBLE AS total_amount,
    count(*) FILTER (is_alert) AS alerts,
    coalesce(sum(flagged_exact), 0)::DOUBLE AS alert_amount,
    alerts / nullif(transactions, 0) AS alert_rate,
    avg(fraud_probability) AS mean_probability,
    count(DISTINCT customer_id) AS customers
FROM served, (VALUES ('today'), ('7d'), ('30d'), ('all')) AS ranges(date_range)
WHERE CASE date_range
    WHEN 'today' THEN timestamp::DATE = anchor::DATE
    WHEN '7d' THEN timestamp >= anchor - INTERVAL 7 DAY
    WHEN '30d' THEN timestamp >= anchor - INTERVAL 30 DAY
    ELSE true
END
GROUP BY date_range
