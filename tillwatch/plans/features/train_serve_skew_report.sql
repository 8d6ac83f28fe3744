-- uses: training_values, scoring_values
SELECT
    feature,
    count(*) AS rows_compared,
    count(*) FILTER (abs(t.value - s.value) > 1e-6) AS rows_differing,
    avg(t.value) AS training_mean,
    avg(s.value) AS serving_mean,
    if(rows_differing > 0, max(abs(t.value - s.value)), 0) AS max_difference
FROM training_values t JOIN scoring_values s USING (transaction_id, feature)
WHERE source = 'history'
GROUP BY feature
