-- uses: served, final_outcomes
SELECT
    date_trunc('week', timestamp)::DATE AS week_start,
    age_days,
    count(*) AS transactions,
    count(*) FILTER (final = 1) AS final_frauds,
    count(at_age) AS decided,
    count(*) FILTER (at_age = 1) AS frauds,
    sum(if(at_age = 1, exact, 0))::DOUBLE AS fraud_amount,
    count(*) FILTER (at_age <> final) AS overturned
FROM (
    SELECT *, (
        SELECT first(is_fraud ORDER BY known_at DESC, outcome_id DESC)
        FROM fraud_outcomes AS finding
        WHERE finding.transaction_id = served.transaction_id AND is_fraud IS NOT NULL
            AND known_at <= timestamp + to_days(age_days)
    ) AS at_age
    FROM served, (VALUES (1), (7), (14), (30), (60)) AS ages(age_days)
) LEFT JOIN final_outcomes USING (transaction_id)
GROUP BY week_start, age_days
