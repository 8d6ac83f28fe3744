-- uses: served, located_cardholders
WITH measured AS (
    SELECT *, CASE WHEN is_located AND has_home THEN
        2 * 6371 * asin(sqrt(least(1, sin(radians(latitude - home_lat) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(home_lat))
            * sin(radians(longitude - home_lon) / 2) ^ 2)))
    END AS km
    FROM served LEFT JOIN located_cardholders USING (customer_id)
)
SELECT
    risk_score,
    CASE
        WHEN km IS NULL THEN 'unknown'
        WHEN km < 50 THEN 'local'
        WHEN km < 500 THEN 'regional'
        WHEN km < 5000 THEN 'far'
        ELSE 'remote'
    END AS distance_band,
    count(amount) AS transactions,
    coalesce(sum(exact), 0)::DOUBLE AS total_amount,
    count(*) FILTER (is_alert) AS alerts,
    coalesce(sum(flagged_exact), 0)::DOUBLE AS alert_amount,
    alerts / nullif(transactions, 0) AS alert_rate,
    avg(fraud_probability) AS mean_probability,
    avg(km) AS mean_distance_km
FROM measured
GROUP BY risk_score, distance_band
