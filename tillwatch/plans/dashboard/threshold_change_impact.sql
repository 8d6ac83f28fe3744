-- uses: served, candidate_thresholds
WITH judged AS (
    SELECT
        *,
        coalesce(fraud_probability >= threshold, false) AS is_flagged,
        count(*) FILTER (is_flagged) OVER (PARTITION BY threshold, timestamp::DATE) AS that_day
    FROM candidate_thresholds LEFT JOIN served ON true
)
SELECT
    threshold,
    count(*) FILTER (is_flagged) AS flagged,
    sum(if(is_flagged, exact, 0))::DOUBLE AS flagged_amount,
    count(DISTINCT customer_id) FILTER (is_flagged) AS flagged_customers,
    count(*) FILTER (is_flagged AND NOT is_alert) AS gained,
    count(*) FILTER (is_alert AND NOT is_flagged) AS lost,
    max(that_day) AS peak_daily_flagged
FROM judged
GROUP BY threshold
