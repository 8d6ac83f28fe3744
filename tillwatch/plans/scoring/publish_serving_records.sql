-- uses: build_transaction_features, score_transactions, upsert_triage_state
SELECT
    f.*,
    s.* EXCLUDE (transaction_id),
    CASE WHEN abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude, longitude) <> (0, 0)
        AND abs(home_lat) <= 90 AND abs(home_lon) <= 180 AND (home_lat, home_lon) <> (0, 0)
    THEN 2 * 6371 * asin(sqrt(least(1, sin(radians(latitude - home_lat) / 2) ^ 2
        + cos(radians(latitude)) * cos(radians(home_lat))
        * sin(radians(longitude - home_lon) / 2) ^ 2)))
    END AS distance_from_home,
    coalesce(triage_status, 'new') AS triage_status
FROM build_transaction_features f
JOIN score_transactions s USING (transaction_id)
LEFT JOIN upsert_triage_state USING (transaction_id)
