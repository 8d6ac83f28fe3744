-- uses: served, upsert_triage_state
WITH standing AS (
    SELECT * REPLACE (coalesce(triage_status, 'new') AS triage_status)
    FROM served LEFT JOIN upsert_triage_state USING (transaction_id)
    WHERE is_alert
)
SELECT
    triage_status,
    count(transaction_id) AS alerts,
    coalesce(sum(exact), 0)::DOUBLE AS alert_amount,
    min(timestamp) AS oldest_alert_time,
    median(floor(epoch(updated_at)) - tick) AS median_seconds_to_state
FROM unnest(['new', 'under_review', 'resolved', 'escalated']) AS states(triage_status)
LEFT JOIN standing USING (triage_status)
GROUP BY triage_status
