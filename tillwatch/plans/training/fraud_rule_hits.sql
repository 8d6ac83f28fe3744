SELECT
    transaction_id,
    if(amount::DECIMAL(20, 8) > 1.3 * customer_monthly_limit, 1, 0) AS over_limit,
    if(risk_score >= 8 AND transaction_city <> customer_home_city, 1, 0) AS risky_away,
    if(device_type = 'Tablet', 1, 0) AS on_tablet,
    (1 - 0.98 * (1 - 0.5 * over_limit) * (1 - 0.25 * risky_away) * (1 - 0.05 * on_tablet))::DOUBLE
        AS rule_probability
FROM labelled_txns LEFT JOIN cardholders USING (customer_id)
