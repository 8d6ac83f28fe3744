-- uses: served
WITH totals AS (
    SELECT
        *,
        sum(exact) OVER (PARTITION BY customer_id ORDER BY tick RANGE 2592000 PRECEDING) AS total,
        row_number() OVER (PARTITION BY customer_id ORDER BY timestamp, transaction_id) AS place
    FROM served JOIN cardholders USING (customer_id)
), breaches AS (
    SELECT *, place - row_number() OVER (PARTITION BY customer_id ORDER BY place) AS episode
    FROM totals
    WHERE total > customer_monthly_limit
)
SELECT
    arg_min(transaction_id, place) AS first_transaction_id,
    customer_id,
    customer_monthly_limit,
    min(timestamp) AS start_time,
    max(timestamp) AS end_time,
    count(*) AS transactions,
    max(total)::DOUBLE AS peak_total
FROM breaches
GROUP BY customer_id, customer_monthly_limit, episode
