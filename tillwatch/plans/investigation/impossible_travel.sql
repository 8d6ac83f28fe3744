-- uses: served
WITH legs AS (
    SELECT *, lag(s) OVER (PARTITION BY customer_id ORDER BY timestamp, transaction_id) AS origin
    FROM served s
    WHERE is_located
)
SELECT
    transaction_id,
    customer_id,
    origin.transaction_id AS previous_transaction_id,
    2 * 6371 * asin(sqrt(least(1, sin(radians(latitude - origin.latitude) / 2) ^ 2
        + cos(radians(latitude)) * cos(radians(origin.latitude))
        * sin(radians(longitude - origin.longitude) / 2) ^ 2))) AS distance_km,
    tick - origin.tick AS gap_seconds,
    3600 * distance_km / nullif(gap_seconds, 0) AS speed_kmh
FROM legs
WHERE distance_km > 100 AND distance_km > gap_seconds / 4
