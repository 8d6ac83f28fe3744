-- The served transactions with the values that most reports derive from them.
SELECT
    *,
    floor(epoch(timestamp))::BIGINT AS tick,
    coalesce(fraud_probability >= threshold_used, false) AS is_alert,
    amount::DECIMAL(20, 8) AS exact,
    if(is_alert, exact, 0) AS flagged_exact,
    coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude, longitude) <> (0, 0),
        false) AS is_located,
    max(timestamp) OVER () AS anchor
FROM served_txns
