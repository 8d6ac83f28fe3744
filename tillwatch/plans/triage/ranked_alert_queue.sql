-- uses: served, upsert_triage_state
SELECT
    row_number() OVER (ORDER BY fraud_probability DESC, amount DESC, transaction_id)
        AS queue_position,
    transaction_id, customer_id, timestamp, amount, transaction_city, fraud_probability,
    coalesce(state.triage_status, 'new') AS triage_status
FROM served LEFT JOIN upsert_triage_state state USING (transaction_id)
WHERE is_alert AND state.triage_status IS DISTINCT FROM 'resolved'
