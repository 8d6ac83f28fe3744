-- uses: served
SELECT
    transaction_id,
    count(*) OVER last_hour AS txn_count_1h,
    (sum(exact) OVER last_hour)::DOUBLE AS total_1h,
    count(*) OVER last_day AS txn_count_24h,
    (sum(exact) OVER last_day)::DOUBLE AS total_24h,
    count(*) OVER last_week AS txn_count_7d,
    (sum(exact) OVER last_week)::DOUBLE AS total_7d,
    count(*) OVER last_month AS txn_count_30d,
    (sum(exact) OVER last_month)::DOUBLE AS total_30d,
    max(amount) OVER last_day AS max_amount_24h,
    count(DISTINCT transaction_city) OVER last_day AS cities_24h
FROM served
WINDOW
    last_hour AS (PARTITION BY customer_id ORDER BY tick RANGE 3600 PRECEDING),
    last_day AS (PARTITION BY customer_id ORDER BY tick RANGE 86400 PRECEDING),
    last_week AS (PARTITION BY customer_id ORDER BY tick RANGE 604800 PRECEDING),
    last_month AS (PARTITION BY customer_id ORDER BY tick RANGE 2592000 PRECEDING)
