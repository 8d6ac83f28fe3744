-- uses: served
SELECT
    row_number() OVER (ORDER BY sum(exact) DESC, count(*) DESC, customer_id)::INT AS "position",
    customer_id,
    count(*) AS alerts,
    sum(exact)::DOUBLE AS alert_amount,
    max(fraud_probability) AS max_probability,
    max(timestamp) AS last_alert_time,
    risk_score,
    customer_home_city
FROM served LEFT JOIN cardholders USING (customer_id)
WHERE is_alert
GROUP BY customer_id, risk_score, customer_home_city
QUALIFY "position" <= 100
