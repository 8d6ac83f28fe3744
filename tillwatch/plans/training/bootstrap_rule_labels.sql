-- uses: cardholder_rule_risk
WITH draws AS (
    SELECT id, [('0x' || md5('42:' || id)[i : i + 7])::BIGINT / 2 ^ 32 FOR i IN [1, 9, 17, 25]] AS u
    FROM (SELECT customer_id FROM cardholders UNION SELECT transaction_id FROM served_txns) ids(id)
), rated AS (
    SELECT customer_id, customer_home_city, customer_monthly_limit, coalesce(
        risk_score, least(base_score + if(u[1] < 0.3, 2, 0) + floor(3 * u[2]), 10)
    ) AS risk_score
    FROM cardholders JOIN cardholder_rule_risk USING (customer_id) JOIN draws ON id = customer_id
), caused AS (
    SELECT served_txns.*, CASE
        WHEN amount::DECIMAL(20, 8) > 1.3 * customer_monthly_limit AND u[1] < 0.5 THEN 'over_limit'
        WHEN risk_score >= 8 AND transaction_city <> customer_home_city AND u[2] < 0.25
            THEN 'risky_away'
        WHEN device_type = 'Tablet' AND u[3] < 0.05 THEN 'on_tablet'
        WHEN u[4] < 0.02 THEN 'background'
    END AS label_cause
    FROM served_txns LEFT JOIN rated USING (customer_id) JOIN draws ON id = transaction_id
)
SELECT
    transaction_id,
    customer_id,
    strftime(timestamp, '%Y-%m-%d %H:%M:%S') AS timestamp,
    amount,
    merchant_category,
    device_type,
    transaction_city,
    latitude AS txn_lat,
    longitude AS txn_lon,
    (label_cause IS NOT NULL)::INT AS is_fraud,
    label_cause
FROM caused
