-- uses: served, final_outcomes
SELECT
    date_trunc('week', timestamp)::DATE AS week_start,
    threshold_used,
    count(*) FILTER (is_alert) AS alerts,
    count(*) FILTER (is_alert AND final = 1) AS confirmed_fraud,
    count(*) FILTER (is_alert AND final = 0) AS confirmed_genuine,
    count(*) FILTER (is_alert AND final IS NULL) AS pending,
    count(*) FILTER (NOT is_alert AND final = 1) AS missed_frauds,
    confirmed_fraud / greatest(alerts, 1) AS confirmed_share,
    confirmed_fraud / greatest(confirmed_fraud + confirmed_genuine, 1) AS "precision",
    confirmed_fraud / greatest(confirmed_fraud + missed_frauds, 1) AS recall
FROM served LEFT JOIN final_outcomes USING (transaction_id)
WHERE fraud_probability IS NOT NULL AND threshold_used IS NOT NULL
GROUP BY week_start, threshold_used
