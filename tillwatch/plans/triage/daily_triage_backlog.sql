-- uses: served, served_dates, valid_actions
WITH standing AS (
    SELECT txn_date, coalesce(triage_status, 'new') AS triage_status, s.transaction_id
    FROM served s
    JOIN served_dates ON timestamp::DATE <= txn_date
    LEFT JOIN valid_actions a ON a.transaction_id = s.transaction_id AND acted_at::DATE <= txn_date
    WHERE is_alert
    QUALIFY row_number() OVER (
        PARTITION BY txn_date, s.transaction_id ORDER BY acted_at DESC, action_id DESC
    ) = 1
), cells AS (
    SELECT txn_date, unnest(['new', 'under_review', 'resolved', 'escalated']) AS triage_status
    FROM served_dates
)
SELECT txn_date AS backlog_date, triage_status, count(transaction_id) AS alerts
FROM cells LEFT JOIN standing USING (txn_date, triage_status)
GROUP BY txn_date, triage_status
