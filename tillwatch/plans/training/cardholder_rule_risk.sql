SELECT
    customer_id,
    CASE WHEN customer_age < 25 THEN 2 WHEN customer_age > 60 THEN 1 ELSE 0 END AS age_points,
    1 + if(customer_monthly_limit >= 2500, 1, 0) + if(customer_monthly_limit >= 5000, 1, 0)
        AS limit_points,
    1 + coalesce(is_high_risk, 0) AS city_points,
    age_points + limit_points + city_points AS base_score,
    least(base_score + 4, 10) AS max_score,
    CASE
        WHEN risk_score BETWEEN base_score AND max_score THEN 'ok'
        WHEN risk_score < base_score THEN 'below'
        WHEN risk_score > max_score THEN 'above'
        ELSE 'missing'
    END AS audit
FROM cardholders LEFT JOIN cities ON city = customer_home_city
