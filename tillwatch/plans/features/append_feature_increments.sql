-- uses: point_in_time_features
SELECT increment_date, * EXCLUDE (source, increment_date, is_fraud)
FROM point_in_time_features
WHERE source = 'increment'
