-- uses: served
WITH gaps AS (
    SELECT *, tick - lag(tick) OVER (PARTITION BY customer_id ORDER BY timestamp, transaction_id)
        AS gap
    FROM served
), runs AS (
    SELECT *, count(*) FILTER (gap > 300) OVER (
        PARTITION BY customer_id ORDER BY timestamp, transaction_id
    ) AS run
    FROM gaps
)
SELECT
    first(transaction_id ORDER BY timestamp, transaction_id) AS first_transaction_id,
    customer_id,
    min(timestamp) AS start_time,
    max(timestamp) AS end_time,
    count(*) AS transactions,
    sum(exact)::DOUBLE AS total_amount,
    min(amount) AS min_amount,
    max(amount) AS max_amount,
    count(*) FILTER (is_alert) AS alerts
FROM runs
GROUP BY customer_id, run
HAVING transactions > 1
