-- uses: served, served_dates
SELECT
    txn_date,
    count(amount) AS transactions,
    coalesce(sum(exact), 0)::DOUBLE AS total_amount,
    count(*) FILTER (is_alert) AS alerts,
    coalesce(sum(flagged_exact), 0)::DOUBLE AS alert_amount,
    alerts / nullif(transactions, 0) AS alert_rate,
    avg(fraud_probability) AS mean_probability,
    sum(alerts) OVER last_week / nullif(sum(transactions) OVER last_week, 0) AS alert_rate_7d
FROM served_dates LEFT JOIN served ON timestamp::DATE = txn_date
GROUP BY txn_date
WINDOW last_week AS (ORDER BY txn_date ROWS 6 PRECEDING)
