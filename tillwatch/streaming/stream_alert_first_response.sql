-- uses: served, valid_actions
SELECT
    s.transaction_id,
    timestamp AS alert_time,
    (action_id IS NOT NULL)::INT AS answered,
    action_id,
    triage_status AS response_status,
    acted_at AS responded_at
FROM served s
LEFT JOIN valid_actions a ON a.transaction_id = s.transaction_id AND triage_status <> 'new'
    AND acted_at BETWEEN timestamp AND timestamp + INTERVAL 24 HOUR
WHERE is_alert
QUALIFY row_number() OVER (PARTITION BY s.transaction_id ORDER BY acted_at, action_id) = 1
